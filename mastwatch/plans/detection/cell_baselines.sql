-- uses: cell_metric_baselines
SELECT
    cell_id,
    samples,
    max(mean_value) FILTER (metric = 'latency_ms') AS mean_latency_ms,
    max(std_value) FILTER (metric = 'latency_ms') AS std_latency_ms,
    max(mean_value) FILTER (metric = 'packet_loss_pct') AS mean_packet_loss_pct,
    max(std_value) FILTER (metric = 'packet_loss_pct') AS std_packet_loss_pct,
    max(mean_value) FILTER (metric = 'throughput_mbps') AS mean_throughput_mbps,
    max(std_value) FILTER (metric = 'throughput_mbps') AS std_throughput_mbps,
    max(mean_value) FILTER (metric = 'active_users') AS mean_active_users,
    max(std_value) FILTER (metric = 'active_users') AS std_active_users,
    max(mean_value) FILTER (metric = 'signal_strength_dbm') AS mean_signal_strength_dbm,
    max(std_value) FILTER (metric = 'signal_strength_dbm') AS std_signal_strength_dbm,
    max(mean_value) FILTER (metric = 'cpu_usage_pct') AS mean_cpu_usage_pct,
    max(std_value) FILTER (metric = 'cpu_usage_pct') AS std_cpu_usage_pct,
    max(mean_value) FILTER (metric = 'memory_usage_pct') AS mean_memory_usage_pct,
    max(std_value) FILTER (metric = 'memory_usage_pct') AS std_memory_usage_pct
FROM cell_metric_baselines
GROUP BY cell_id, samples
