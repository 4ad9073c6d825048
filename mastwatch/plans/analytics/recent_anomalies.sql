SELECT
    row_number() OVER (ORDER BY event_ts DESC, cell_id, model_version)::INTEGER AS place,
    * EXCLUDE (detected_ts)
FROM anomaly_scores
WHERE is_anomaly
QUALIFY place <= 50
