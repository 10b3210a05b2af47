-- uses: local_time
SELECT
    patient_key, therapy_night,
    count(*) AS session_count,
    count(DISTINCT device_id) AS device_count,
    sum(duration_minutes)::BIGINT AS total_minutes,
    sum(ahi * duration_minutes) FILTER (isfinite(ahi)) / sum(duration_minutes) FILTER (isfinite(ahi)) AS ahi,
    max(ahi) FILTER (isfinite(ahi)) AS max_ahi,
    (sum(duration_minutes) >= 240)::INT AS compliant_night
FROM local_time
JOIN kept_uploads USING (device_id, session_start_utc, patient_key)
GROUP BY 1, 2
