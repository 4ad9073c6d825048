-- uses: unticketed_alerts
SELECT
    alert_id,
    md5('ticket for ' || alert_id) AS sys_id,
    printf(
        'INC%07d',
        (SELECT count(*) FROM tickets) + row_number() OVER (ORDER BY a.created_ts, alert_id)
    ) AS ticket_number,
    short_description,
    'mock' AS sink,
    TIMESTAMPTZ '2025-06-03 22:30:00+00' AS created_ts
FROM unticketed_alerts a
