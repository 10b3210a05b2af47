-- uses: erased_patients, vault_refresh, kept_uploads, silver_events
WITH personal_rows AS (
    SELECT
        unnest([
            'bronze.device_sessions', if(_dq_passed, 'bronze.device_sessions_clean', 'quarantine.device_sessions_rejected')
        ]) AS table_name,
        sha256(patient_id || 'fixture-salt') AS patient_key
    FROM judged_records
    UNION ALL
    SELECT 'phi_restricted.patient_identity_map', patient_key FROM vault_refresh
    UNION ALL
    SELECT 'silver.device_events', patient_key FROM silver_events
    UNION ALL
    SELECT unnest(['silver.device_sessions', 'gold.patient_compliance_summary', 'gold.patient_ahi_trend']), patient_key
    FROM kept_uploads
), all_rows AS (
    SELECT table_name, coalesce(patient_key IN (FROM erased_patients), false) AS erased FROM personal_rows
    UNION ALL
    SELECT 'gold.device_fleet_health', bool_and(patient_key IN (FROM erased_patients)) FROM kept_uploads GROUP BY device_id
)
SELECT
    table_name,
    count(erased) AS rows_before,
    count(*) FILTER (erased) AS rows_removed,
    count(*) FILTER (NOT erased) AS rows_after
FROM (
    SELECT unnest([
        'bronze.device_sessions', 'quarantine.device_sessions_rejected', 'bronze.device_sessions_clean',
        'phi_restricted.patient_identity_map', 'silver.device_sessions', 'silver.device_events',
        'gold.patient_compliance_summary', 'gold.patient_ahi_trend', 'gold.device_fleet_health'
    ]) AS table_name
)
LEFT JOIN all_rows USING (table_name)
GROUP BY ALL
