-- Each step finds a cell's next poll that is outside the cooldown and has something to alert.
-- uses: graded_flags
WITH RECURSIVE anomalies AS (
    SELECT
        cell_id, event_ts, site_id, severity,
        (epoch_us(min(detected_ts)) + 19999999) // 20000000 * 20 AS ready_s,
        epoch_us(event_ts + INTERVAL 45 MINUTE) AS expiry_us
    FROM graded_flags
    GROUP BY cell_id, event_ts, site_id, severity
),
polls AS (
    SELECT cell_id, min(ready_s) AS poll_s
    FROM anomalies
    WHERE ready_s * 1000000 < expiry_us
    GROUP BY cell_id
    UNION ALL
    SELECT cell_id, min(greatest(ready_s, poll_s + 900))
    FROM polls
    JOIN anomalies USING (cell_id)
    WHERE ready_s > poll_s AND greatest(ready_s, poll_s + 900) * 1000000 < expiry_us
    GROUP BY cell_id
)
SELECT cell_id, event_ts, to_timestamp(min(poll_s)) AS created_ts, site_id, severity
FROM anomalies
JOIN polls USING (cell_id)
WHERE poll_s >= ready_s AND poll_s * 1000000 < expiry_us
GROUP BY cell_id, event_ts, site_id, severity
