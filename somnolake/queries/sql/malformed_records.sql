-- uses: export_fields
SELECT
    file_name,
    line_no,
    CASE
        WHEN count(field_name) = 0 THEN 'unparseable'
        WHEN bool_or(mistyped) THEN 'mistyped'
        WHEN bool_or(field_text IS NULL AND field_name IN (
            'record_id', 'schema_version', 'patient_id', 'device_id', 'session_start_utc', 'session_end_utc',
            'ingestion_batch_id'
        )) THEN 'missing_required'
    END AS fault,
    raw_line
FROM export_lines
LEFT JOIN export_fields USING (file_name, line_no)
GROUP BY file_name, line_no, raw_line
HAVING fault IS NOT NULL
