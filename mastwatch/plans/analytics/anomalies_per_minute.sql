SELECT date_trunc('minute', event_ts) AS minute_ts, count(*) AS anomalies
FROM anomaly_scores
WHERE is_anomaly AND event_ts BETWEEN '2025-06-03 10:30:00+00' AND '2025-06-03 22:30:00+00'
GROUP BY ALL
