SELECT
    incident_id,
    i.cell_id,
    incident_type,
    count(event_ts) AS scored_rows,
    count(*) FILTER (is_anomaly) AS flagged_rows,
    flagged_rows > 0 AS detected,
    min(event_ts) FILTER (is_anomaly) AS first_flag_ts,
    (epoch_us(first_flag_ts) - epoch_us(start_ts)) / 1e6 AS delay_seconds
FROM incidents i
LEFT JOIN (FROM anomaly_scores WHERE model_version = 'legacy_v1') s
    ON s.cell_id = i.cell_id AND event_ts BETWEEN start_ts AND coalesce(end_ts, 'infinity')
GROUP BY incident_id, i.cell_id, incident_type, start_ts
