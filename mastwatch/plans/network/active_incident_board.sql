WITH last_known AS (
    SELECT cell_id, event_ts AS last_event_ts, network_status, active_users
    FROM cell_metrics
    WHERE event_ts <= TIMESTAMPTZ '2025-06-03 22:30:00+00'
    QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY event_ts DESC) = 1
)
SELECT
    incident_id, cell_id, incident_type, severity,
    (epoch_us(TIMESTAMPTZ '2025-06-03 22:30:00+00') - epoch_us(start_ts)) / 60e6 AS open_minutes,
    site_id, region, last_event_ts, network_status, active_users
FROM incidents
LEFT JOIN cells USING (cell_id)
LEFT JOIN sites USING (site_id)
LEFT JOIN last_known USING (cell_id)
WHERE TIMESTAMPTZ '2025-06-03 22:30:00+00' BETWEEN start_ts AND coalesce(end_ts, 'infinity')
