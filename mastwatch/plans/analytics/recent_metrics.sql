SELECT
    row_number() OVER (ORDER BY event_ts DESC, cell_id)::INTEGER AS place,
    cell_id, event_ts, site_id, region, technology, latency_ms, throughput_mbps, packet_loss_pct,
    network_status
FROM cell_metrics
QUALIFY place <= 50
