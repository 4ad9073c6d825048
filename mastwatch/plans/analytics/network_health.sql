SELECT
    count(DISTINCT cell_id) AS active_cells,
    round((100 * avg((network_status = 'UP')::INTEGER))::DECIMAL(28, 10), 1)::DOUBLE AS health_pct,
    round(avg(latency_ms)::DECIMAL(28, 10), 1)::DOUBLE AS avg_latency_ms,
    round(avg(throughput_mbps)::DECIMAL(28, 10), 1)::DOUBLE AS avg_throughput_mbps,
    round(avg(packet_loss_pct)::DECIMAL(28, 10), 2)::DOUBLE AS avg_packet_loss_pct,
    (SELECT count(*) FROM alerts WHERE created_ts > '2025-06-03 22:15:00+00') AS active_alerts
FROM cell_metrics
WHERE event_ts > '2025-06-03 22:15:00+00'
