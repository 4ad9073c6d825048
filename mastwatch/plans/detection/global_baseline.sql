-- uses: metric_readings
SELECT
    scope,
    metric,
    count(*) AS samples,
    avg(reading) AS mean_value,
    CASE WHEN count(DISTINCT reading) = 1 THEN 1 ELSE stddev_pop(reading) END AS std_value
FROM (
    SELECT 'all' AS scope, * FROM metric_readings
    UNION ALL
    SELECT 'training', * FROM metric_readings WHERE NOT in_incident
)
GROUP BY scope, metric
