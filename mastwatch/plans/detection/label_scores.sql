-- uses: labelled_scores
SELECT cell_id, event_ts, model_version, is_anomaly, in_incident::INTEGER AS is_incident
FROM labelled_scores
