SELECT
    cell_id, site_id, region, technology, band, max_capacity_users, site_type, is_repeat_offender
FROM cells
JOIN sites USING (site_id)
