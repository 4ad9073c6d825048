WITH opened AS (
    SELECT *
    FROM (
        SELECT * EXCLUDE (change_kind, sent_ts), sent_ts AS created_ts
        FROM incident_feed
        WHERE change_kind = 'started'
            AND incident_id IS NOT NULL AND start_ts IS NOT NULL
            AND cell_id IN (SELECT cell_id FROM cells)
            AND incident_type IN ('CONGESTION', 'HARDWARE', 'OUTAGE', 'INTERFERENCE')
            AND severity IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
        UNION ALL BY NAME
        SELECT * FROM incidents
    )
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY change_id NULLS FIRST) = 1
)
SELECT
    incident_id, cell_id, incident_type, start_ts,
    coalesce(
        (
            SELECT arg_max(f.end_ts, f.change_id)
            FROM incident_feed f
            WHERE f.change_kind = 'ended' AND f.incident_id = o.incident_id AND f.end_ts IS NOT NULL
                AND (o.change_id IS NULL OR f.change_id > o.change_id)
        ),
        end_ts
    ) AS end_ts,
    severity, created_ts
FROM opened o
