-- uses: export_lines
-- Each agreed field of each line that is an object: whether it is there, whether it fits, and its text.
WITH agreed AS (
    SELECT unnest([
        'record_id', 'schema_version', 'patient_id', 'device_id', 'device_model', 'mask_type', 'patient_timezone',
        'session_start_utc', 'session_end_utc', 'severity_label_device', 'ingestion_batch_id', 'source_export_ts_utc'
    ]) AS field_name, 'text' AS kind
    UNION ALL
    SELECT unnest(['duration_minutes', 'leak_large_event_count', 'humidifier_setting']), 'integer'
    UNION ALL
    SELECT unnest([
        'ahi', 'avg_spo2_pct', 'min_spo2_pct', 'leak_rate_avg_lpm', 'mask_off_minutes', 'pressure_avg_cmh2o',
        'pressure_95th_cmh2o'
    ]), 'number'
    UNION ALL
    SELECT 'events', 'list'
)
SELECT
    file_name, line_no, field_name,
    json_type(object, '$.' || field_name) AS found,
    json_extract_string(object, '$.' || field_name) AS field_text,
    found != 'NULL' AND NOT CASE kind
        WHEN 'text' THEN found = 'VARCHAR'
        WHEN 'integer' THEN found IN ('BIGINT', 'UBIGINT') AND TRY_CAST(field_text AS INT) IS NOT NULL
        WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ELSE found = 'ARRAY'
    END AS mistyped,
    if(kind = 'text' OR NOT mistyped, field_text, NULL) AS usable_text
FROM export_lines, agreed
WHERE object IS NOT NULL
