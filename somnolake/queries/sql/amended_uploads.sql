-- uses: clean_uploads
WITH requests AS (
    SELECT * REPLACE (timezone('UTC', session_start_utc) AS session_start_utc), amendment_type = 'correct' AS corrects
    FROM session_amendments
)
SELECT
    device_id, session_start_utc, patient_key,
    coalesce(
        last(new_ahi ORDER BY requested_at_utc, amendment_id) FILTER (corrects AND isfinite(new_ahi) AND new_ahi >= 0),
        ahi
    ) AS ahi,
    coalesce(
        last(new_duration_minutes ORDER BY requested_at_utc, amendment_id)
            FILTER (corrects AND new_duration_minutes BETWEEN 1 AND 1440),
        duration_minutes
    ) AS duration_minutes,
    count(*) FILTER (corrects) AS correction_count
FROM (FROM clean_uploads WHERE wins AND is_valid)
LEFT JOIN requests USING (device_id, session_start_utc)
GROUP BY device_id, session_start_utc, patient_key, ahi, duration_minutes
HAVING count(*) FILTER (amendment_type = 'void') = 0
