-- uses: consent_filter, erased_patients, registered_patients
SELECT
    sha256(patient_key || 'study-salt') AS study_key,
    row_number() OVER in_order AS session_no,
    (session_start_utc::DATE - first_value(session_start_utc::DATE) OVER in_order)::INT AS study_day,
    coalesce(band, 'unknown') AS age_band,
    duration_minutes, ahi, avg_spo2_pct, leak_rate_avg_lpm
FROM kept_uploads
SEMI JOIN consent_filter USING (device_id, session_start_utc)
LEFT JOIN registered_patients USING (patient_key)
WHERE patient_key NOT IN (FROM erased_patients)
WINDOW in_order AS (PARTITION BY patient_key ORDER BY session_start_utc, device_id)
