WITH newest AS (
    SELECT 'cell' AS scope, cell_id AS scope_id, max(event_ts) AS last_event_ts
    FROM cells
    LEFT JOIN cell_metrics USING (cell_id)
    GROUP BY cell_id
    UNION ALL
    SELECT 'network', 'all', max(event_ts) FROM cell_metrics
)
SELECT
    *,
    (epoch_us(TIMESTAMPTZ '2025-06-03 22:30:00+00') - epoch_us(last_event_ts)) / 1e6
        AS freshness_seconds
FROM newest
