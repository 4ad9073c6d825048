-- Flagged scores per cell and hour.
SELECT cell_id, date_trunc('hour', event_ts) AS hour_ts, count(*) AS anomalies
FROM anomaly_scores
WHERE is_anomaly
GROUP BY ALL
