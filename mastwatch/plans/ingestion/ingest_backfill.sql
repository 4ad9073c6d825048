-- uses: judged_log, new_measurements
WITH everything AS (
    SELECT cell_id, event_ts, latency_ms, 'stored' AS origin FROM cell_metrics
    UNION ALL
    SELECT cell_id, event_ts, latency_ms, 'added' FROM new_measurements
    UNION ALL
    SELECT cell_id, event_ts, NULL, 'offered' FROM judged_log WHERE stage IS NULL
)
SELECT
    cell_id,
    event_ts::DATE AS event_date,
    count(*) FILTER (origin = 'stored') AS rows_before,
    count(*) FILTER (origin = 'added') AS rows_added,
    count(*) FILTER (origin = 'offered') - rows_added AS duplicates,
    rows_before + rows_added AS rows_after,
    avg(latency_ms) AS avg_latency_ms
FROM everything
GROUP BY cell_id, event_date
