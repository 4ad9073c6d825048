WITH RECURSIVE flagged AS (
    SELECT DISTINCT cell_id, event_ts FROM anomaly_scores WHERE is_anomaly
),
alerted AS (
    SELECT cell_id, unnest([5, 15, 30, 60]) AS cooldown_minutes, min(event_ts) AS event_ts
    FROM flagged
    GROUP BY cell_id
    UNION ALL
    SELECT a.cell_id, cooldown_minutes, min(f.event_ts)
    FROM alerted a
    JOIN flagged f
        ON f.cell_id = a.cell_id AND f.event_ts >= a.event_ts + to_minutes(cooldown_minutes)
    GROUP BY a.cell_id, cooldown_minutes
)
SELECT
    cell_id,
    cooldown_minutes,
    count(*) AS alert_count,
    (SELECT count(*) FROM flagged f WHERE f.cell_id = a.cell_id) - count(*) AS suppressed,
    max(event_ts) AS last_alert_ts
FROM alerted a
GROUP BY cell_id, cooldown_minutes
