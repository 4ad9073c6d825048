-- uses: new_measurements, hourly_anomalies
WITH everything AS (
    SELECT *, date_trunc('hour', event_ts) AS hour_ts
    FROM (SELECT * FROM cell_metrics UNION ALL BY NAME SELECT * FROM new_measurements)
)
SELECT
    cell_id,
    hour_ts,
    min(site_id) AS site_id,
    min(region) AS region,
    min(technology) AS technology,
    avg(latency_ms) AS avg_latency_ms,
    quantile_cont(latency_ms, 0.95::DOUBLE) AS p95_latency_ms,
    avg(throughput_mbps) AS avg_throughput_mbps,
    avg(packet_loss_pct) AS avg_packet_loss_pct,
    max(active_users) AS max_active_users,
    avg(cpu_usage_pct) AS avg_cpu_usage_pct,
    count(*) AS sample_count,
    coalesce(max(anomalies), 0) AS anomaly_count,
    count(msg_offset) AS rows_added,
    CASE WHEN rows_added < sample_count THEN 'updated' ELSE 'inserted' END AS change
FROM everything
LEFT JOIN hourly_anomalies USING (cell_id, hour_ts)
GROUP BY cell_id, hour_ts
HAVING rows_added > 0
