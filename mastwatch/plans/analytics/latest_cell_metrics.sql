SELECT m.* EXCLUDE (is_duplicate, processed_ts), max_capacity_users
FROM cell_metrics m
JOIN cells USING (cell_id)
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY event_ts DESC) = 1
