-- uses: judged_records
SELECT
    * EXCLUDE (start_at, end_at, exported_at)
        REPLACE (start_at AS session_start_utc, end_at AS session_end_utc, exported_at AS source_export_ts_utc),
    sha256(patient_id || 'fixture-salt') AS patient_key,
    duration_minutes IS NOT NULL AND ahi IS NOT NULL AND _dq_spo2_in_range AS is_valid,
    row_number() OVER (
        PARTITION BY device_id, start_at
        ORDER BY _ingested_at_utc DESC, exported_at DESC NULLS LAST, record_id DESC NULLS LAST, _source_file DESC,
            schema_version DESC, device_model DESC, mask_type DESC, patient_timezone DESC, end_at DESC,
            duration_minutes DESC, ahi DESC, severity_label_device DESC, avg_spo2_pct DESC,
            min_spo2_pct DESC, leak_rate_avg_lpm DESC, leak_large_event_count DESC, mask_off_minutes DESC,
            pressure_avg_cmh2o DESC, pressure_95th_cmh2o DESC, humidifier_setting DESC, ingestion_batch_id DESC,
            patient_key DESC,
            -- Inside lists DuckDB ranks null highest, so each value follows a flag that says it is there.
            [(e IS NOT NULL, e.event_id IS NOT NULL, e.event_id, e.event_type IS NOT NULL, e.event_type,
                e.event_timestamp_utc IS NOT NULL, e.event_timestamp_utc, e.duration_seconds IS NOT NULL,
                e.duration_seconds, e.spo2_min_pct IS NOT NULL, e.spo2_min_pct) FOR e IN events] DESC
    ) AS place,
    place = 1 AS wins
FROM judged_records
WHERE _dq_passed
