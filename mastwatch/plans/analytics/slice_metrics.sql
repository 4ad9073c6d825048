-- uses: dashboard_range
SELECT * EXCLUDE (is_duplicate, processed_ts)
FROM dashboard_range
WHERE region IN ('Arvenmoor', 'Belquist Bay') AND technology = '5G'
