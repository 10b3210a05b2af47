-- uses: kept_uploads
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY device_id ORDER BY session_start_utc)
            - row_number() OVER (PARTITION BY device_id, patient_key ORDER BY session_start_utc) AS run
    FROM kept_uploads
)
SELECT
    device_id, patient_key,
    min(session_start_utc) AS valid_from_utc,
    lead(min(session_start_utc)) OVER (PARTITION BY device_id ORDER BY min(session_start_utc)) AS valid_to_utc,
    valid_to_utc IS NULL AS is_current,
    count(*) AS session_count
FROM numbered
GROUP BY device_id, patient_key, run
