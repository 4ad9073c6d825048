-- uses: judged_log
SELECT
    cell_id, event_ts, site_id, region, technology, active_users, throughput_mbps, latency_ms,
    packet_loss_pct, signal_strength_dbm, cpu_usage_pct, memory_usage_pct, network_status,
    msg_partition, msg_offset
FROM judged_log
WHERE stage IS NULL
QUALIFY row_number() OVER (
    PARTITION BY cell_id, event_ts ORDER BY ingest_ts, msg_partition, msg_offset
) = 1
