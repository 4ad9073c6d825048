-- uses: judged_log, new_measurements
SELECT
    msg_partition,
    count(DISTINCT msg_offset) FILTER (stage IS NULL) AS raw_messages,
    count(DISTINCT msg_offset) FILTER (stage IS NOT NULL) AS quarantined,
    quarantined AS dead_lettered,
    (SELECT count(*) FROM new_measurements n WHERE n.msg_partition = j.msg_partition)
        AS clean_added,
    max(msg_offset) + 1 AS next_offset
FROM judged_log j
GROUP BY msg_partition
