-- Every message with its shape, its JSON object if it is one, and the fields that can be read.
WITH texts AS (
    SELECT *, row_number() OVER () AS row_id, try(decode(msg_value)) AS text FROM metric_messages
),
shaped AS MATERIALIZED (
    SELECT
        * EXCLUDE (text),
        CASE
            WHEN msg_value IS NULL THEN 'other'
            WHEN text IS NULL OR NOT json_valid(text) THEN 'invalid'
            WHEN json_type(text) = 'OBJECT' THEN 'object'
            ELSE 'other'
        END AS shape,
        CASE WHEN shape = 'object' THEN text END AS doc
    FROM texts
),
members AS (
    SELECT row_id, name, nth, json_type(doc, '$.' || name) AS kind, doc ->> ('$.' || name) AS text
    FROM shaped, unnest([
        'timestamp', 'site_id', 'cell_id', 'region', 'technology', 'active_users',
        'throughput_mbps', 'latency_ms', 'packet_loss_pct', 'signal_strength_dbm',
        'cpu_usage_pct', 'memory_usage_pct', 'network_status'
    ]) WITH ORDINALITY AS fields(name, nth)
),
readings AS (
    SELECT
        *,
        CASE WHEN kind = 'VARCHAR' THEN text END AS as_text,
        CASE
            WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE)
        END AS as_number,
        CASE
            WHEN name != 'timestamp' THEN NULL
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try(to_timestamp(as_number))
            WHEN regexp_full_match(
                as_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
            ) THEN try_cast(as_text AS TIMESTAMPTZ)
        END AS as_time
    FROM members
),
events AS (
    SELECT
        row_id,
        string_agg(name, ', ' ORDER BY nth) FILTER (text IS NULL) AS absent_fields,
        max(as_text) FILTER (name = 'cell_id') AS cell_id,
        max(as_time) FILTER (year(as_time) BETWEEN 1 AND 9999) AS event_ts,
        max(as_text) FILTER (name = 'site_id') AS site_id,
        max(as_text) FILTER (name = 'region') AS region,
        max(as_text) FILTER (name = 'technology') AS technology,
        max(try_cast(as_number AS INTEGER))
            FILTER (name = 'active_users' AND as_number = floor(as_number)) AS active_users,
        max(as_number) FILTER (name = 'throughput_mbps') AS throughput_mbps,
        max(as_number) FILTER (name = 'latency_ms') AS latency_ms,
        max(as_number) FILTER (name = 'packet_loss_pct') AS packet_loss_pct,
        max(as_number) FILTER (name = 'signal_strength_dbm') AS signal_strength_dbm,
        max(as_number) FILTER (name = 'cpu_usage_pct') AS cpu_usage_pct,
        max(as_number) FILTER (name = 'memory_usage_pct') AS memory_usage_pct,
        max(as_text) FILTER (name = 'network_status') AS network_status
    FROM readings
    GROUP BY row_id
)
SELECT * FROM shaped JOIN events USING (row_id)
