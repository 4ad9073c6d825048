SELECT cell_id, alert_id, severity, possible_cause, ticket_number, sink, created_ts
FROM alerts
WHERE cell_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY created_ts DESC, alert_id) = 1
