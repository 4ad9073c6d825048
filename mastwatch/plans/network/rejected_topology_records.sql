-- uses: loaded_sites
WITH checked AS (
    SELECT DISTINCT
        *,
        CASE entity
            WHEN 'site' THEN CASE
                WHEN site_id IS NULL THEN 'missing site_id'
                WHEN region IS NULL THEN 'missing region'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'missing coordinates'
                WHEN coalesce(site_type, '') NOT IN ('urban', 'suburban', 'highway')
                    THEN 'invalid site_type'
            END
            WHEN 'cell' THEN CASE
                WHEN cell_id IS NULL THEN 'missing cell_id'
                WHEN band IS NULL THEN 'missing band'
                WHEN coalesce(technology, '') NOT IN ('4G', '5G') THEN 'invalid technology'
                WHEN coalesce(max_capacity_users, 0) <= 0 THEN 'capacity must be above 0'
                WHEN site_id IS NULL OR site_id NOT IN (SELECT site_id FROM loaded_sites)
                    THEN 'unknown site_id'
            END
            ELSE 'unknown entity'
        END AS reason
    FROM topology_feed
)
SELECT * FROM checked WHERE reason IS NOT NULL
