-- uses: parsed_log
SELECT
    msg_partition, msg_offset, shape, cell_id, event_ts, site_id, region, technology,
    active_users, throughput_mbps, latency_ms, packet_loss_pct, signal_strength_dbm,
    cpu_usage_pct, memory_usage_pct, network_status
FROM parsed_log
