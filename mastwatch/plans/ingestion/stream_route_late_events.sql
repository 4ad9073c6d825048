-- uses: judged_log
SELECT
    msg_partition, msg_offset, cell_id, event_ts,
    age_us / 1e6 AS age_seconds,
    CASE WHEN age_us < -300e6 THEN 'future' WHEN age_us > 25200e6 THEN 'too_old' ELSE 'accepted' END
        AS route
FROM judged_log
WHERE stage IS NULL OR stage > 4
