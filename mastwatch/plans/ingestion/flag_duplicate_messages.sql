-- uses: judged_log
WITH deliveries AS (
    SELECT msg_partition, msg_offset, ingest_ts, cell_id, event_ts, count(*) AS deliveries
    FROM judged_log
    WHERE stage IS NULL
    GROUP BY ALL
)
SELECT
    msg_partition, msg_offset, cell_id, event_ts, deliveries,
    CASE
        WHEN processed_ts IS NOT NULL THEN 'stored'
        WHEN row_number() OVER (
            PARTITION BY cell_id, event_ts ORDER BY ingest_ts, msg_partition, msg_offset
        ) = 1 THEN 'first'
        ELSE 'repeat'
    END AS outcome
FROM deliveries
LEFT JOIN cell_metrics USING (cell_id, event_ts)
