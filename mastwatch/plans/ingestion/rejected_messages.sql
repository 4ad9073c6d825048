-- The quarantine table without its payload, whose layout is free.
-- uses: judged_log
SELECT msg_partition, msg_offset, ingest_ts, error_class, error_reason, msg_value AS raw_value
FROM judged_log
WHERE stage IS NOT NULL
