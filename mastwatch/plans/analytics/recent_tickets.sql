SELECT row_number() OVER (ORDER BY created_ts DESC, sys_id)::INTEGER AS place, * EXCLUDE (payload)
FROM tickets
QUALIFY place <= 50
