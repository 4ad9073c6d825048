-- uses: judged_log
SELECT
    row_number() OVER (ORDER BY ingest_ts DESC, msg_partition, msg_offset)::INTEGER AS place,
    ingest_ts, error_class, error_reason, msg_partition, msg_offset
FROM judged_log
WHERE stage IS NOT NULL
QUALIFY place <= 50
