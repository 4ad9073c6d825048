WITH sequenced AS (
    SELECT
        *,
        (
            SELECT max(p.event_ts)
            FROM cell_metrics p
            WHERE p.cell_id = m.cell_id AND p.event_ts < m.event_ts
                AND p.processed_ts <= m.processed_ts
        ) AS prev_event_ts
    FROM cell_metrics m
)
SELECT
    m.cell_id,
    m.event_ts,
    prev_event_ts,
    m.active_users / greatest(max_capacity_users, 1) AS utilization,
    coalesce(m.latency_ms - p.latency_ms, 0) AS d_latency_ms,
    coalesce(m.throughput_mbps - p.throughput_mbps, 0) AS d_throughput_mbps
FROM sequenced m
JOIN cells c ON c.cell_id = m.cell_id
LEFT JOIN cell_metrics p ON p.cell_id = m.cell_id AND p.event_ts = prev_event_ts
