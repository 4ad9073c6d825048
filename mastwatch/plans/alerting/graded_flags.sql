-- Every flagged score of a known cell's measurement, with that measurement and its grade.
SELECT
    m.* EXCLUDE (is_duplicate, processed_ts),
    max_capacity_users,
    model_version,
    anomaly_score,
    detected_ts,
    CASE
        WHEN network_status = 'DOWN' OR throughput_mbps < 1 OR packet_loss_pct >= 50 THEN 'CRITICAL'
        WHEN packet_loss_pct >= 10 AND latency_ms >= 150 THEN 'HIGH'
        WHEN packet_loss_pct >= 3 OR latency_ms >= 80 THEN 'MEDIUM'
        ELSE 'LOW'
    END AS severity
FROM cell_metrics m
JOIN anomaly_scores USING (cell_id, event_ts)
JOIN cells USING (cell_id)
WHERE is_anomaly
