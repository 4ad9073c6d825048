-- uses: labelled_scores
SELECT
    model_version,
    hour(event_ts)::INTEGER AS hour_of_day,
    count(*) AS normal_scores,
    count(*) FILTER (is_anomaly) AS false_positives,
    false_positives / normal_scores AS false_positive_rate
FROM labelled_scores
WHERE NOT in_incident
GROUP BY model_version, hour_of_day
