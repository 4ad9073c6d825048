WITH chosen AS (SELECT site_id FROM sites WHERE region IN ('Arvenmoor', 'Belquist Bay'))
SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY option_value) AS place
FROM (
    SELECT 'region' AS list_name, region AS option_value FROM sites
    UNION SELECT 'technology', technology FROM cells
    UNION SELECT 'site_id', site_id FROM chosen
    UNION SELECT 'cell_id', cell_id FROM cells JOIN chosen USING (site_id)
)
