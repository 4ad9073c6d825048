-- uses: loaded_sites, loaded_cells
SELECT 'site' AS entity, site_id AS entity_id, * FROM loaded_sites
UNION ALL BY NAME
SELECT 'cell' AS entity, cell_id AS entity_id, * EXCLUDE (cell_id) FROM loaded_cells
