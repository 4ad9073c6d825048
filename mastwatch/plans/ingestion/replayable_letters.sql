-- The dead letters whose payload is a non-empty object, with the key that it is republished under.
WITH letters AS (
    SELECT *, try(json_extract(decode(msg_value), '$.payload')) AS payload FROM dead_letters
)
SELECT
    msg_partition, msg_offset, coalesce(nullif(payload ->> '$.cell_id', ''), 'unknown') AS new_key
FROM letters
WHERE json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0
