-- uses: labelled_measurements, metric_readings, cell_metric_baselines, global_baseline
WITH deviations AS (
    SELECT
        cell_id, event_ts, metric,
        (reading - coalesce(own.mean_value, network.mean_value))
            / coalesce(own.std_value, network.std_value) AS z
    FROM metric_readings
    LEFT JOIN cell_metric_baselines own USING (cell_id, metric)
    JOIN (FROM global_baseline WHERE scope = 'all') network USING (metric)
),
z_scores AS (
    SELECT
        cell_id,
        event_ts,
        max(z) FILTER (metric = 'latency_ms') AS z_latency_ms,
        max(z) FILTER (metric = 'packet_loss_pct') AS z_packet_loss_pct,
        max(z) FILTER (metric = 'throughput_mbps') AS z_throughput_mbps,
        max(z) FILTER (metric = 'active_users') AS z_active_users,
        max(z) FILTER (metric = 'signal_strength_dbm') AS z_signal_strength_dbm,
        max(z) FILTER (metric = 'cpu_usage_pct') AS z_cpu_usage_pct,
        max(z) FILTER (metric = 'memory_usage_pct') AS z_memory_usage_pct
    FROM deviations
    GROUP BY cell_id, event_ts
)
SELECT
    cell_id, event_ts, latency_ms, packet_loss_pct, throughput_mbps,
    active_users::DOUBLE AS active_users, signal_strength_dbm, cpu_usage_pct, memory_usage_pct,
    active_users / greatest(max_capacity_users, 1) AS utilization,
    z_scores.* EXCLUDE (cell_id, event_ts),
    coalesce(latency_ms - lag(latency_ms) OVER history, 0) AS d_latency_ms,
    coalesce(throughput_mbps - lag(throughput_mbps) OVER history, 0) AS d_throughput_mbps
FROM labelled_measurements
JOIN z_scores USING (cell_id, event_ts)
WINDOW history AS (PARTITION BY cell_id ORDER BY event_ts)
