SELECT
    cell_id,
    count(*) AS pairs,
    count(*) FILTER (o.is_anomaly AND n.is_anomaly) AS both_flag,
    count(*) FILTER (o.is_anomaly AND NOT n.is_anomaly) AS old_only,
    count(*) FILTER (NOT o.is_anomaly AND n.is_anomaly) AS new_only,
    count(*) FILTER (NOT o.is_anomaly AND NOT n.is_anomaly) AS neither_flags,
    avg(n.anomaly_score - o.anomaly_score) AS avg_score_shift
FROM anomaly_scores o
JOIN anomaly_scores n USING (cell_id, event_ts)
WHERE o.model_version = 'legacy_v1' AND n.model_version = 'legacy_v2'
GROUP BY cell_id
