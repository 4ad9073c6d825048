SELECT
    cell_id,
    event_ts,
    model_version,
    network_status = 'DOWN' OR throughput_mbps < 1 OR packet_loss_pct > 50 AS forced,
    CASE WHEN forced THEN least(s.anomaly_score, -0.25) ELSE s.anomaly_score END AS anomaly_score,
    forced OR s.is_anomaly AS is_anomaly
FROM anomaly_scores s
JOIN cell_metrics USING (cell_id, event_ts)
