SELECT
    region,
    count(*) AS anomalies,
    row_number() OVER (ORDER BY count(*) DESC, region)::INTEGER AS place
FROM anomaly_scores
JOIN cell_metrics USING (cell_id, event_ts)
WHERE is_anomaly
GROUP BY region
