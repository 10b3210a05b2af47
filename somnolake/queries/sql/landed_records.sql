-- uses: export_fields
WITH records AS (
    SELECT file_name, line_no, map(list(field_name), list(usable_text)) AS f FROM export_fields GROUP BY ALL
)
SELECT
    f['record_id'] AS record_id,
    f['schema_version'] AS schema_version,
    f['patient_id'] AS patient_id,
    f['device_id'] AS device_id,
    f['device_model'] AS device_model,
    f['mask_type'] AS mask_type,
    f['patient_timezone'] AS patient_timezone,
    f['session_start_utc'] AS session_start_utc,
    f['session_end_utc'] AS session_end_utc,
    f['duration_minutes']::INT AS duration_minutes,
    f['ahi']::DOUBLE AS ahi,
    f['severity_label_device'] AS severity_label_device,
    f['avg_spo2_pct']::DOUBLE AS avg_spo2_pct,
    f['min_spo2_pct']::DOUBLE AS min_spo2_pct,
    f['leak_rate_avg_lpm']::DOUBLE AS leak_rate_avg_lpm,
    f['leak_large_event_count']::INT AS leak_large_event_count,
    f['mask_off_minutes']::DOUBLE AS mask_off_minutes,
    f['pressure_avg_cmh2o']::DOUBLE AS pressure_avg_cmh2o,
    f['pressure_95th_cmh2o']::DOUBLE AS pressure_95th_cmh2o,
    f['humidifier_setting']::INT AS humidifier_setting,
    from_json(f['events'], '[{
        "event_id": "VARCHAR", "event_type": "VARCHAR", "event_timestamp_utc": "VARCHAR",
        "duration_seconds": "DOUBLE", "spo2_min_pct": "DOUBLE"
    }]') AS events,
    f['ingestion_batch_id'] AS ingestion_batch_id,
    f['source_export_ts_utc'] AS source_export_ts_utc,
    file_name, landed_at_utc, object
FROM export_lines
LEFT JOIN records USING (file_name, line_no)
