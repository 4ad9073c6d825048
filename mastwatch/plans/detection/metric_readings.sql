-- One row per measurement of a known cell and metric.
-- uses: labelled_measurements
SELECT cell_id, event_ts, in_incident, metric, reading
FROM (SELECT * REPLACE (active_users::DOUBLE AS active_users) FROM labelled_measurements)
UNPIVOT (
    reading FOR metric IN (
        latency_ms, packet_loss_pct, throughput_mbps, active_users, signal_strength_dbm,
        cpu_usage_pct, memory_usage_pct
    )
)
