-- uses: rolling_ahi
SELECT patient_key, session_start_utc::DATE AS session_date, ahi, ahi_7night_avg, severity_label_device FROM rolling_ahi
