-- The cells once the topology feed is applied.
-- uses: loaded_sites
SELECT
    cell_id, site_id, technology, band, max_capacity_users,
    coalesce(is_repeat_offender, false) AS is_repeat_offender
FROM (
    SELECT *
    FROM topology_feed
    WHERE entity = 'cell'
        AND cell_id IS NOT NULL AND band IS NOT NULL
        AND technology IN ('4G', '5G') AND max_capacity_users > 0
        AND site_id IN (SELECT site_id FROM loaded_sites)
    UNION ALL BY NAME
    SELECT * FROM cells
)
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY change_id DESC NULLS LAST) = 1
