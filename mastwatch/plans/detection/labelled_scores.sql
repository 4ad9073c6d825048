-- Every score with whether an incident covers it.
SELECT
    *,
    EXISTS (
        FROM incidents i
        WHERE i.cell_id = s.cell_id AND event_ts BETWEEN start_ts AND coalesce(end_ts, 'infinity')
    ) AS in_incident
FROM anomaly_scores s
