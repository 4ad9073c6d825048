WITH sequenced AS (
    SELECT
        cell_id, event_ts, latency_ms, throughput_mbps, max_capacity_users,
        lag(latency_ms) OVER history AS prev_latency,
        lag(throughput_mbps) OVER history AS prev_throughput
    FROM cell_metrics
    JOIN cells USING (cell_id)
    WINDOW history AS (PARTITION BY cell_id ORDER BY event_ts)
)
SELECT
    cell_id,
    event_ts,
    (row_number() OVER (ORDER BY event_ts, cell_id) - 1) // 8000 + 1 AS batch_no,
    * EXCLUDE (cell_id, event_ts)
FROM sequenced
ANTI JOIN (FROM anomaly_scores WHERE model_version = 'legacy_v1') USING (cell_id, event_ts)
