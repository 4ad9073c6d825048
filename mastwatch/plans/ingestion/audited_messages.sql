-- The audit log without its payload, whose layout is free.
-- uses: judged_log
SELECT msg_partition, msg_offset, ingest_ts, cell_id, event_ts, latency_ms
FROM judged_log
WHERE stage IS NULL
