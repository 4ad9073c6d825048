-- The sites once the topology feed is applied.
SELECT site_id, region, latitude, longitude, site_type
FROM (
    SELECT *
    FROM topology_feed
    WHERE entity = 'site'
        AND site_id IS NOT NULL AND region IS NOT NULL
        AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND site_type IN ('urban', 'suburban', 'highway')
    UNION ALL BY NAME
    SELECT * FROM sites
)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY change_id DESC NULLS LAST) = 1
