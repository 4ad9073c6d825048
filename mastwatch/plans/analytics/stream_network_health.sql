WITH minutes AS (
    SELECT DISTINCT epoch_us(minute) + 60000000 * ahead AS as_of_us
    FROM (SELECT DISTINCT date_trunc('minute', event_ts) AS minute FROM cell_metrics),
        range(16) AS steps(ahead)
)
SELECT
    to_timestamp(as_of_us // 1000000) AS as_of,
    count(*) AS samples,
    count(DISTINCT cell_id) AS active_cells,
    100 * avg((network_status = 'UP')::INTEGER) AS health_pct,
    avg(latency_ms) AS avg_latency_ms,
    avg(throughput_mbps) AS avg_throughput_mbps,
    avg(packet_loss_pct) AS avg_packet_loss_pct
FROM minutes
JOIN cell_metrics ON epoch_us(event_ts) > as_of_us - 900000000 AND epoch_us(event_ts) <= as_of_us
GROUP BY as_of_us
