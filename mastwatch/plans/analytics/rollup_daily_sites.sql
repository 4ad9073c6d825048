WITH flagged AS (
    SELECT site_id, event_ts::DATE AS day_ts, count(*) AS anomalies
    FROM anomaly_scores
    JOIN cells USING (cell_id)
    WHERE is_anomaly
    GROUP BY ALL
)
SELECT * EXCLUDE (anomalies), coalesce(anomalies, 0) AS anomaly_count
FROM (
    SELECT
        site_id,
        event_ts::DATE AS day_ts,
        min(region) AS region,
        avg(latency_ms) AS avg_latency_ms,
        avg(throughput_mbps) AS avg_throughput_mbps,
        avg(packet_loss_pct) AS avg_packet_loss_pct,
        max(active_users) AS max_active_users,
        count(*) FILTER (network_status = 'DOWN') * 10 / 60 AS outage_minutes
    FROM cell_metrics
    GROUP BY ALL
)
LEFT JOIN flagged USING (site_id, day_ts)
