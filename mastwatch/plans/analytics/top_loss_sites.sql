SELECT row_number() OVER (ORDER BY avg_loss DESC, site_id, region)::INTEGER AS place, *
FROM (
    SELECT site_id, region, round(avg(packet_loss_pct)::DECIMAL(28, 10), 3)::DOUBLE AS avg_loss
    FROM cell_metrics
    WHERE event_ts > '2025-06-03 16:30:00+00'
    GROUP BY ALL
)
QUALIFY place <= 10
