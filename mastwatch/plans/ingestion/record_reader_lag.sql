WITH polls AS (
    SELECT poll_no::INTEGER AS poll_no, msg_partition,
        min(msg_offset) AS low_offset, max(msg_offset) + 1 AS high_offset,
        max(msg_offset + 1) FILTER (poll_no = 5 OR poll_no > 0
            AND ingest_ts < TIMESTAMPTZ '2025-06-03 22:30:00+00' + to_hours(poll_no)
        ) AS committed_offset
    FROM metric_messages, range(6) AS numbers(poll_no)
    GROUP BY ALL
), lags AS (
    SELECT *, high_offset - coalesce(committed_offset, low_offset) AS partition_lag FROM polls
)
SELECT *, (sum(partition_lag) OVER (PARTITION BY poll_no))::BIGINT AS snapshot_lag FROM lags
