WITH followed AS (
    SELECT
        m.site_id,
        m.event_ts::DATE AS day_ts,
        (
            SELECT bool_or(is_anomaly)
            FROM anomaly_scores s
            WHERE s.cell_id = m.cell_id AND s.event_ts = m.event_ts
        ) AS is_flagged,
        a.severity,
        EXISTS (FROM tickets t WHERE t.alert_id = a.alert_id) AS has_ticket
    FROM cell_metrics m
    LEFT JOIN alerts a ON a.cell_id = m.cell_id AND a.event_ts = m.event_ts
)
SELECT
    site_id,
    day_ts,
    count(*) AS measurements,
    count(is_flagged) AS scored,
    count(*) FILTER (is_flagged) AS flagged,
    count(severity) AS alerted,
    count(*) FILTER (severity IN ('HIGH', 'CRITICAL')) AS severe,
    count(*) FILTER (has_ticket) AS ticketed
FROM followed
GROUP BY site_id, day_ts
