-- uses: clean_uploads
SELECT
    device_id, session_start_utc,
    count(*) AS upload_count,
    count(DISTINCT record_id) AS record_count,
    min(_ingested_at_utc) AS first_ingested_utc,
    max(_ingested_at_utc) AS last_ingested_utc,
    max(record_id) FILTER (wins) AS winning_record_id,
    count(DISTINCT (patient_id, duration_minutes, ahi)) > 1 AS values_changed
FROM clean_uploads
GROUP BY ALL
HAVING count(*) > 1
