-- uses: kept_uploads, silver_events
WITH purges(as_of, kept_before, kept_from) AS (
    VALUES (DATE '2026-04-01', DATE '-infinity', DATE '2020-04-01'), (DATE '2031-12-15', DATE '2020-04-01', DATE '2025-12-15')
), dated_rows(table_name, record_date) AS (
    SELECT
        unnest([
            'bronze.device_sessions', if(_dq_passed, 'bronze.device_sessions_clean', 'quarantine.device_sessions_rejected')
        ]),
        coalesce(start_at, _ingested_at_utc)
    FROM judged_records
    UNION ALL
    SELECT 'phi_restricted.patient_identity_map', max(session_start_utc) FROM clean_uploads GROUP BY patient_key
    UNION ALL
    SELECT 'silver.device_events', session_start_utc FROM silver_events
    UNION ALL
    SELECT
        unnest(['silver.device_sessions', 'gold.patient_compliance_summary', 'gold.patient_ahi_trend']), session_start_utc
    FROM kept_uploads
    UNION ALL
    SELECT 'gold.device_fleet_health', max(session_start_utc) FROM kept_uploads GROUP BY device_id
), weeks AS (
    SELECT as_of, sum(millionths) OVER week AS total, count(millionths) OVER week AS scored
    FROM (SELECT *, if(isfinite(ahi), round(ahi * 1e6), NULL)::HUGEINT AS millionths FROM kept_uploads)
    JOIN purges ON session_start_utc >= kept_from
    WINDOW week AS (
        PARTITION BY as_of, patient_key ORDER BY date_trunc('second', session_start_utc)
        RANGE BETWEEN INTERVAL 518400 SECONDS PRECEDING AND CURRENT ROW
    )
), controls AS (
    SELECT as_of, sum(((2 * total + 10000 * scored) // nullif(20000 * scored, 0)) / 100) AS trend, count(*) AS sessions
    FROM weeks
    GROUP BY ALL
)
SELECT
    as_of, table_name,
    count(*) FILTER (record_date >= kept_before) AS rows_before,
    count(*) FILTER (record_date >= kept_before AND record_date < kept_from) AS rows_removed,
    count(*) FILTER (record_date >= kept_from) AS rows_after,
    CASE table_name
        WHEN 'gold.patient_ahi_trend' THEN coalesce(any_value(trend), 0)
        WHEN 'gold.device_fleet_health' THEN coalesce(any_value(sessions), 0)
    END AS control_total
FROM (
    SELECT *, unnest([
        'bronze.device_sessions', 'quarantine.device_sessions_rejected', 'bronze.device_sessions_clean',
        'phi_restricted.patient_identity_map', 'silver.device_sessions', 'silver.device_events',
        'gold.patient_compliance_summary', 'gold.patient_ahi_trend', 'gold.device_fleet_health'
    ]) AS table_name
    FROM purges
)
LEFT JOIN dated_rows USING (table_name)
LEFT JOIN controls USING (as_of)
GROUP BY as_of, table_name
