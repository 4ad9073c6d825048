SELECT
    alert_id, t.ticket_number, sys_id AS ticket_sys_id, t.sink, a.ticket_sys_id AS previous_sys_id
FROM alerts a
JOIN (
    FROM tickets
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY created_ts DESC, sys_id) = 1
) t USING (alert_id)
WHERE a.ticket_number IS DISTINCT FROM t.ticket_number
    OR a.ticket_sys_id IS DISTINCT FROM sys_id
    OR a.sink IS DISTINCT FROM t.sink
