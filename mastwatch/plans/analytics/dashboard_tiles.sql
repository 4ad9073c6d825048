-- uses: dashboard_range, active_incident_board
SELECT
    count(DISTINCT cell_id) AS active_cells,
    100 * avg((network_status = 'UP')::INTEGER) AS availability_pct,
    (SELECT count(*) FROM active_incident_board) AS active_incidents,
    avg(latency_ms) AS avg_latency_ms,
    avg(throughput_mbps) AS avg_throughput_mbps,
    (
        SELECT count(*)
        FROM anomaly_scores JOIN dashboard_range USING (cell_id, event_ts)
        WHERE is_anomaly
    ) AS anomaly_count
FROM dashboard_range
