-- Every parsed message with the first stage that it fails, its error class and the reason.
-- uses: parsed_log
WITH complaints AS (
    SELECT
        *,
        epoch_us(ingest_ts) - epoch_us(event_ts) AS age_us,
        list_filter([
            CASE WHEN event_ts IS NULL THEN 'invalid timestamp' END,
            CASE WHEN coalesce(site_id, '') = '' THEN 'invalid site_id' END,
            CASE WHEN coalesce(cell_id, '') = '' THEN 'invalid cell_id' END,
            CASE WHEN coalesce(region, '') = '' THEN 'invalid region' END,
            CASE
                WHEN technology IS NULL THEN 'invalid technology'
                WHEN technology NOT IN ('4G', '5G') THEN 'technology must be 4G or 5G'
            END,
            CASE
                WHEN active_users IS NULL THEN 'invalid active_users'
                WHEN active_users < 0 THEN 'active_users must be >= 0'
            END,
            CASE
                WHEN throughput_mbps IS NULL THEN 'invalid throughput_mbps'
                WHEN throughput_mbps < 0 THEN 'metric must be >= 0'
            END,
            CASE
                WHEN latency_ms IS NULL THEN 'invalid latency_ms'
                WHEN latency_ms < 0 THEN 'metric must be >= 0'
            END,
            CASE
                WHEN packet_loss_pct IS NULL THEN 'invalid packet_loss_pct'
                WHEN packet_loss_pct NOT BETWEEN 0 AND 100
                    THEN 'percentage must be between 0 and 100'
            END,
            CASE
                WHEN signal_strength_dbm IS NULL THEN 'invalid signal_strength_dbm'
                WHEN signal_strength_dbm NOT BETWEEN -140 AND 0
                    THEN 'signal_strength_dbm must be between -140 and 0'
            END,
            CASE
                WHEN cpu_usage_pct IS NULL THEN 'invalid cpu_usage_pct'
                WHEN cpu_usage_pct NOT BETWEEN 0 AND 100
                    THEN 'percentage must be between 0 and 100'
            END,
            CASE
                WHEN memory_usage_pct IS NULL THEN 'invalid memory_usage_pct'
                WHEN memory_usage_pct NOT BETWEEN 0 AND 100
                    THEN 'percentage must be between 0 and 100'
            END,
            CASE
                WHEN network_status IS NULL THEN 'invalid network_status'
                WHEN network_status NOT IN ('UP', 'DOWN') THEN 'network_status must be UP or DOWN'
            END
        ], lambda complaint: complaint IS NOT NULL) AS complaints
    FROM parsed_log
),
staged AS (
    SELECT
        *,
        CASE
            WHEN shape != 'object' THEN 1
            WHEN absent_fields IS NOT NULL THEN 2
            WHEN regexp_matches(complaints::VARCHAR, 'must be|signal') THEN 3
            WHEN len(complaints) > 0 THEN 4
            WHEN age_us NOT BETWEEN -300e6 AND 25200e6 THEN 5
            WHEN cell_id NOT IN (SELECT cell_id FROM cells) THEN 6
            WHEN site_id NOT IN (SELECT site_id FROM sites) THEN 6
        END AS stage
    FROM complaints
)
SELECT
    *,
    CASE
        WHEN stage IN (1, 4, 6) THEN 'schema_fail'
        WHEN stage = 2 THEN 'missing_field'
        WHEN stage IN (3, 5) THEN 'range_fail'
    END AS error_class,
    CASE
        WHEN shape = 'invalid' THEN 'invalid json'
        WHEN stage = 1 THEN 'payload is not an object'
        WHEN stage = 2 THEN 'missing fields: ' || absent_fields
        WHEN stage IN (3, 4) THEN complaints[1]
        WHEN stage = 5 AND age_us < 0 THEN 'timestamp is in the future'
        WHEN stage = 5 THEN 'timestamp too old (' || round_even(age_us / 1e6, 0)::BIGINT || 's)'
        WHEN stage = 6 AND cell_id NOT IN (SELECT cell_id FROM cells)
            THEN 'unknown cell_id: ' || cell_id
        WHEN stage = 6 THEN 'unknown site_id: ' || site_id
    END AS error_reason
FROM staged
