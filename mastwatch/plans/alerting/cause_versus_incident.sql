-- uses: diagnose_causes
WITH labelled AS (
    SELECT coalesce(incident_type, 'NONE') AS incident_type, possible_cause
    FROM diagnose_causes d
    LEFT JOIN incidents i
        ON i.cell_id = d.cell_id AND event_ts BETWEEN start_ts AND coalesce(end_ts, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY d.cell_id, event_ts ORDER BY start_ts DESC, incident_id
    ) = 1
)
SELECT
    incident_type,
    possible_cause,
    count(*) AS measurements,
    count(*) / sum(count(*)) OVER (PARTITION BY incident_type) AS share
FROM labelled
GROUP BY incident_type, possible_cause
