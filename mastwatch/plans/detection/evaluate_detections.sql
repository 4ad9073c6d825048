-- uses: labelled_scores
WITH outcomes AS (
    SELECT
        model_version,
        count(*) AS samples,
        count(*) FILTER (is_anomaly AND in_incident) AS true_positives,
        count(*) FILTER (is_anomaly AND NOT in_incident) AS false_positives,
        count(*) FILTER (NOT is_anomaly AND NOT in_incident) AS true_negatives,
        count(*) FILTER (NOT is_anomaly AND in_incident) AS false_negatives,
        coalesce(avg(in_incident::INTEGER) FILTER (is_anomaly), 0) AS p,
        coalesce(avg(is_anomaly::INTEGER) FILTER (in_incident), 0) AS r,
        coalesce(avg(is_anomaly::INTEGER) FILTER (NOT in_incident), 0) AS false_alarms
    FROM labelled_scores
    GROUP BY model_version
)
SELECT
    * EXCLUDE (p, r, false_alarms),
    round(p::DECIMAL(28, 10), 4)::DOUBLE AS "precision",
    round(r::DECIMAL(28, 10), 4)::DOUBLE AS recall,
    round(coalesce(2 * p * r / nullif(p + r, 0), 0)::DECIMAL(28, 10), 4)::DOUBLE AS f1,
    round(false_alarms::DECIMAL(28, 10), 4)::DOUBLE AS false_positive_rate
FROM outcomes
