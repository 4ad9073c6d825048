-- uses: open_anomalies
SELECT * EXCLUDE (severity)
FROM open_anomalies
ANTI JOIN (FROM alerts WHERE created_ts > '2025-06-03 22:15:00+00') USING (cell_id)
WHERE event_ts > '2025-06-03 21:45:00+00'
