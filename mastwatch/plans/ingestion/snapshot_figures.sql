-- The quality snapshots without the two figures that are measured while ingestion runs.
-- uses: judged_log, ingest_metrics_stream, consumer_lag
WITH periods AS (
    SELECT DISTINCT time_bucket(INTERVAL 30 SECOND, ingest_ts) + INTERVAL 30 SECOND AS snapshot_ts
    FROM metric_messages
)
SELECT
    snapshot_ts,
    count(*) AS records_received,
    count(*) - count(stage) AS records_valid,
    count(stage) AS records_invalid,
    count(*) - count(stage)
        - (SELECT count(*) FROM ingest_metrics_stream WHERE processed_ts < snapshot_ts)
        AS records_duplicate,
    count(*) FILTER (error_class = 'missing_field') AS missing_field,
    count(*) FILTER (error_class = 'schema_fail') AS schema_fail,
    count(*) FILTER (error_class = 'range_fail') AS range_fail,
    (SELECT arg_max(l.consumer_lag, poll_ts) FROM consumer_lag l WHERE poll_ts <= snapshot_ts)
        AS consumer_lag,
    (epoch_us(snapshot_ts) - epoch_us(greatest(
        max(event_ts) FILTER (stage IS NULL), (SELECT max(event_ts) FROM cell_metrics)
    ))) / 1e6 AS freshness_seconds,
    count(*) FILTER (epoch_us(snapshot_ts) - epoch_us(ingest_ts) <= 30e6) / 30 AS records_per_sec
FROM periods
JOIN judged_log ON ingest_ts < snapshot_ts
GROUP BY snapshot_ts
