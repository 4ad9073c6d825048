SELECT
    poll_ts,
    count(*) AS partition_count,
    sum(greatest(
        high_offset - CASE WHEN committed_offset >= 0 THEN committed_offset ELSE low_offset END, 0
    ))::BIGINT AS consumer_lag
FROM consumer_offsets
GROUP BY poll_ts
