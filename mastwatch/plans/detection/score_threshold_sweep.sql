-- uses: labelled_scores
WITH predictions AS (
    SELECT *, anomaly_score < step / 100 AS positive FROM labelled_scores, range(-10, 11) AS s(step)
)
SELECT
    model_version,
    step::INTEGER AS step,
    step / 100 AS threshold,
    count(*) FILTER (positive AND in_incident) AS true_positives,
    count(*) FILTER (positive AND NOT in_incident) AS false_positives,
    count(*) FILTER (NOT positive AND NOT in_incident) AS true_negatives,
    count(*) FILTER (NOT positive AND in_incident) AS false_negatives,
    coalesce(avg(in_incident::INTEGER) FILTER (positive), 0) AS "precision",
    coalesce(avg(positive::INTEGER) FILTER (in_incident), 0) AS recall,
    coalesce(avg(positive::INTEGER) FILTER (NOT in_incident), 0) AS false_positive_rate
FROM predictions
GROUP BY model_version, step
