SELECT * EXCLUDE (detected_ts)
FROM anomaly_scores
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY event_ts DESC, model_version) = 1
