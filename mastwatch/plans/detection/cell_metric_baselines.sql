-- One row per cell and metric, with its mean and spread outside incidents.
-- uses: metric_readings
SELECT
    cell_id,
    metric,
    count(*) AS samples,
    avg(reading) AS mean_value,
    CASE WHEN count(DISTINCT reading) = 1 THEN 1 ELSE stddev_pop(reading) END AS std_value
FROM metric_readings
WHERE NOT in_incident
GROUP BY cell_id, metric
