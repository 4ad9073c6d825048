-- uses: new_measurements
SELECT * EXCLUDE (msg_partition, msg_offset)
FROM new_measurements
JOIN (
    SELECT DISTINCT msg_partition, msg_offset, false AS is_duplicate, ingest_ts AS processed_ts
    FROM metric_messages
) USING (msg_partition, msg_offset)
