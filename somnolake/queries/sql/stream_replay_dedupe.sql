-- uses: clean_uploads
SELECT
    device_id, patient_key, session_start_utc,
    min(_ingested_at_utc) AS first_ingested_utc,
    first(record_id ORDER BY _ingested_at_utc, record_id NULLS FIRST) AS record_id
FROM clean_uploads
GROUP BY 1, 2, 3
