SELECT site_id, region, site_type, latitude, longitude FROM sites
