-- uses: kept_uploads
SELECT
    patient_key, device_id, session_start_utc::DATE AS session_date, duration_minutes, ahi, avg_spo2_pct,
    min_spo2_pct, leak_rate_avg_lpm, (duration_minutes >= 240)::INT AS compliant_night
FROM kept_uploads
