SELECT
    least(greatest(floor(active_users / 150) + 1, 0), 9)::INTEGER AS user_bucket,
    round(avg(latency_ms)::DECIMAL(28, 10), 1)::DOUBLE AS avg_latency_ms,
    count(*) AS samples
FROM cell_metrics
GROUP BY ALL
