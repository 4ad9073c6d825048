-- uses: judged_log, new_measurements
SELECT
    count(*) AS records_received,
    count(*) - count(stage) AS records_valid,
    count(stage) AS records_invalid,
    count(*) - count(stage) - (SELECT count(*) FROM new_measurements) AS records_duplicate,
    count(*) FILTER (error_class = 'missing_field') AS missing_field,
    count(*) FILTER (error_class = 'schema_fail') AS schema_fail,
    count(*) FILTER (error_class = 'range_fail') AS range_fail
FROM judged_log
