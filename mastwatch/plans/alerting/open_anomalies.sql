-- Every flagged measurement without an alert, with its lowest flagged score.
-- uses: graded_flags
SELECT * EXCLUDE (model_version, detected_ts)
FROM graded_flags
ANTI JOIN alerts USING (cell_id, event_ts)
QUALIFY row_number() OVER (PARTITION BY cell_id, event_ts ORDER BY anomaly_score) = 1
