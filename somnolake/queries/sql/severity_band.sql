-- uses: kept_uploads
SELECT
    device_id, session_start_utc, patient_key, ahi, severity_label_device,
    CASE
        WHEN NOT isfinite(ahi) THEN NULL
        WHEN ahi < 5 THEN 'normal' WHEN ahi < 15 THEN 'mild' WHEN ahi < 30 THEN 'moderate' ELSE 'severe'
    END AS severity_band,
    lower(trim(severity_label_device, ' ')) = severity_band AS label_agrees
FROM kept_uploads
