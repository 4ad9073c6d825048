-- uses: alert_candidates, classify_severity, diagnose_causes
SELECT
    cell_id,
    event_ts,
    'ALT-' || upper(sha256(epoch_us(event_ts) || '@' || cell_id)[:24]) AS alert_id,
    site_id,
    severity,
    cause_without_baseline AS alert_type,
    cause_without_baseline AS possible_cause,
    anomaly_score,
    TIMESTAMPTZ '2025-06-03 22:30:00+00' AS created_ts,
    CASE WHEN needs_ticket THEN printf(
        'INC%07d',
        (SELECT count(*) FROM tickets)
            + row_number() OVER (PARTITION BY needs_ticket ORDER BY event_ts DESC, cell_id)
    ) END AS ticket_number,
    CASE WHEN needs_ticket THEN 'mock' END AS sink
FROM alert_candidates
JOIN classify_severity USING (cell_id, event_ts)
JOIN diagnose_causes USING (cell_id, event_ts)
