-- uses: rollup_hourly_cells
SELECT row_number() OVER (ORDER BY p95_latency_ms DESC, cell_id, hour_ts)::INTEGER AS place, *
FROM (
    SELECT
        cell_id, hour_ts, region, technology,
        round(p95_latency_ms::DECIMAL(28, 10), 1)::DOUBLE AS p95_latency_ms,
        round(avg_packet_loss_pct::DECIMAL(28, 10), 2)::DOUBLE AS avg_packet_loss_pct,
        max_active_users, anomaly_count
    FROM rollup_hourly_cells
    WHERE hour_ts BETWEEN '2025-06-03 10:30:00+00' AND '2025-06-03 22:30:00+00'
)
QUALIFY place <= 20
