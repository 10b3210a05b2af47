-- uses: kept_uploads
WITH zoned AS (
    SELECT *, if(
        patient_timezone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%'), patient_timezone, 'UTC'
    ) AS zone_used
    FROM kept_uploads
)
SELECT
    device_id, session_start_utc, patient_key, zone_used,
    timezone(zone_used, timezone('UTC', session_start_utc)) AS start_local,
    timezone(zone_used, timezone('UTC', session_end_utc)) AS end_local,
    date_sub('minute', session_start_utc, start_local)::INT AS utc_offset_minutes,
    end_local - start_local != session_end_utc - session_start_utc AS crosses_clock_change,
    start_local::DATE - (hour(start_local) < 12)::INT AS therapy_night
FROM zoned
