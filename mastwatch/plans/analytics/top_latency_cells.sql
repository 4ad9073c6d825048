SELECT
    row_number() OVER (ORDER BY avg_latency_ms DESC, cell_id, region, technology)::INTEGER AS place,
    *
FROM (
    SELECT
        cell_id, region, technology,
        round(avg(latency_ms)::DECIMAL(28, 10), 2)::DOUBLE AS avg_latency_ms
    FROM cell_metrics
    WHERE event_ts > '2025-06-03 16:30:00+00'
    GROUP BY ALL
)
QUALIFY place <= 10
