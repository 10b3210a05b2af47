-- uses: raw_records = records_after_one_run, quality_gate_run, kept_uploads, silver_events
WITH sizes(table_name, after_gate, size) AS (
    VALUES
        ('bronze.device_sessions', false, (SELECT count(*) FROM raw_records)),
        ('quarantine.device_sessions_rejected', false, (SELECT rejected_rows FROM quality_gate_run)),
        ('bronze.device_sessions_clean', true, (SELECT count(*) FROM clean_uploads)),
        ('phi_restricted.patient_identity_map', true, (SELECT count(DISTINCT patient_id) FROM clean_uploads)),
        ('silver.device_sessions', true, (SELECT count(*) FROM kept_uploads)),
        ('silver.device_events', true, (SELECT count(*) FROM silver_events)),
        ('gold.patient_compliance_summary', true, (SELECT count(*) FROM kept_uploads)),
        ('gold.patient_ahi_trend', true, (SELECT count(*) FROM kept_uploads)),
        ('gold.device_fleet_health', true, (SELECT count(DISTINCT device_id) FROM kept_uploads))
)
SELECT table_name, if(after_gate AND NOT (SELECT gate_passed FROM quality_gate_run), 0, size) AS row_count FROM sizes
