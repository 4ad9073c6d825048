-- uses: open_anomalies
SELECT cell_id, event_ts, severity, severity IN ('HIGH', 'CRITICAL') AS needs_ticket
FROM open_anomalies
