-- uses: hourly_anomalies
SELECT * EXCLUDE (anomalies), coalesce(anomalies, 0) AS anomaly_count
FROM (
    SELECT
        cell_id,
        date_trunc('hour', event_ts) AS hour_ts,
        min(site_id) AS site_id,
        min(region) AS region,
        min(technology) AS technology,
        avg(latency_ms) AS avg_latency_ms,
        quantile_cont(latency_ms, 0.95::DOUBLE) AS p95_latency_ms,
        avg(throughput_mbps) AS avg_throughput_mbps,
        avg(packet_loss_pct) AS avg_packet_loss_pct,
        max(active_users) AS max_active_users,
        avg(cpu_usage_pct) AS avg_cpu_usage_pct,
        count(*) AS sample_count
    FROM cell_metrics
    GROUP BY ALL
)
LEFT JOIN hourly_anomalies USING (cell_id, hour_ts)
