-- uses: open_anomalies, cell_metric_baselines
WITH diagnosed AS (
    SELECT
        *,
        coalesce(nullif(mean_value, 0), greatest(throughput_mbps, 1)) AS baseline_throughput,
        CASE
            WHEN severity = 'CRITICAL' THEN 'OUTAGE'
            WHEN cpu_usage_pct >= 80 AND memory_usage_pct >= 70 THEN 'HARDWARE'
            WHEN signal_strength_dbm <= -100 AND packet_loss_pct >= 3 THEN 'INTERFERENCE'
            ELSE 'MULTIVARIATE_ANOMALY'
        END AS cause_without_baseline
    FROM open_anomalies
    LEFT JOIN (FROM cell_metric_baselines WHERE metric = 'throughput_mbps') USING (cell_id)
)
SELECT
    cell_id,
    event_ts,
    baseline_throughput,
    CASE
        WHEN cause_without_baseline = 'MULTIVARIATE_ANOMALY'
            AND active_users / greatest(max_capacity_users, 1) >= 0.75
            AND throughput_mbps < 0.75 * baseline_throughput
            AND latency_ms >= 50
        THEN 'CONGESTION'
        ELSE cause_without_baseline
    END AS possible_cause,
    cause_without_baseline
FROM diagnosed
