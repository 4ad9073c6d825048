SELECT
    cell_id, event_ts,
    row_number() OVER (PARTITION BY cell_id ORDER BY event_ts)::INTEGER AS place,
    active_users, throughput_mbps, latency_ms, packet_loss_pct, signal_strength_dbm,
    cpu_usage_pct, memory_usage_pct, network_status
FROM (
    SELECT *
    FROM cell_metrics
    QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY event_ts DESC) <= 30
)
