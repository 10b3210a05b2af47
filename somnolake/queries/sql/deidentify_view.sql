-- uses: kept_uploads
SELECT
    patient_key,
    sha256(device_id || 'fixture-salt') AS device_key,
    if(patient_timezone LIKE '%/%', split_part(patient_timezone, '/', 1), NULL) AS zone_area,
    year(session_start_utc)::INT AS session_year,
    mask_type, duration_minutes, ahi, avg_spo2_pct, min_spo2_pct, leak_rate_avg_lpm, pressure_avg_cmh2o
FROM kept_uploads
