-- uses: dashboard_range
SELECT
    date_trunc('minute', event_ts) AS minute_ts,
    avg(latency_ms) AS avg_latency_ms,
    avg(throughput_mbps) AS avg_throughput_mbps,
    avg(packet_loss_pct) AS avg_packet_loss_pct,
    avg(active_users) AS avg_active_users
FROM dashboard_range
GROUP BY ALL
