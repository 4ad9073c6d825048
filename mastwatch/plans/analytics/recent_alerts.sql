SELECT
    row_number() OVER (ORDER BY created_ts DESC, alert_id)::INTEGER AS place,
    alert_id, event_ts, site_id, cell_id, severity, alert_type, anomaly_score, possible_cause,
    ticket_number, sink, created_ts
FROM alerts
QUALIFY place <= 50
