-- The measurements of known cells, with capacity and whether an incident covers them.
SELECT
    m.*,
    max_capacity_users,
    EXISTS (
        FROM incidents i
        WHERE i.cell_id = m.cell_id AND event_ts BETWEEN start_ts AND coalesce(end_ts, 'infinity')
    ) AS in_incident
FROM cell_metrics m
JOIN cells USING (cell_id)
