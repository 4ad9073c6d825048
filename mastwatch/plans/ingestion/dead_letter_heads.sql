-- The published dead letters without their value, whose layout is free.
-- uses: judged_log
SELECT
    msg_partition AS source_partition,
    msg_offset AS source_offset,
    coalesce(nullif(doc ->> '$.cell_id', ''), 'unknown') AS letter_key,
    error_class,
    error_reason
FROM judged_log
WHERE stage IS NOT NULL
