-- uses: labelled_measurements
SELECT
    cell_id, event_ts, active_users, throughput_mbps, latency_ms, packet_loss_pct,
    signal_strength_dbm, cpu_usage_pct, memory_usage_pct, network_status, max_capacity_users,
    lag(latency_ms) OVER history AS prev_latency,
    lag(throughput_mbps) OVER history AS prev_throughput
FROM labelled_measurements
WHERE NOT in_incident
WINDOW history AS (PARTITION BY cell_id ORDER BY event_ts)
