-- uses: graded_flags
WITH RECURSIVE arrivals AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY cell_id ORDER BY detected_ts, event_ts, model_version)
            AS nth
    FROM graded_flags
),
alerted AS (
    SELECT cell_id, nth, event_ts, 1::BIGINT AS alert_no FROM arrivals WHERE nth = 1
    UNION ALL
    SELECT a.cell_id, min(f.nth), arg_min(f.event_ts, f.nth), alert_no + 1
    FROM alerted a
    JOIN arrivals f
        ON f.cell_id = a.cell_id AND f.nth > a.nth AND f.event_ts >= a.event_ts + INTERVAL 15 MINUTE
    GROUP BY a.cell_id, alert_no
)
SELECT cell_id, event_ts, alert_no, model_version, anomaly_score, severity
FROM alerted
JOIN arrivals USING (cell_id, nth, event_ts)
