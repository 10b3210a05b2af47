-- uses: clean_uploads
SELECT
    device_id, session_start_utc, record_id, patient_key,
    duration_minutes IS NULL AS missing_duration,
    ahi IS NULL AS missing_ahi,
    NOT _dq_spo2_in_range AS spo2_out_of_range,
    bool_or(is_valid) OVER (PARTITION BY device_id, session_start_utc) AS valid_copy_lost
FROM clean_uploads
QUALIFY wins AND NOT is_valid
