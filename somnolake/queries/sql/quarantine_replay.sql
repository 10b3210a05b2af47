-- uses: raw_records = records_with_holders, clean_uploads
WITH hashed AS (
    SELECT *, hash(*COLUMNS(* EXCLUDE (lacked_patient, start_text, place, wins))) AS content FROM clean_uploads
), uploads AS (
    SELECT *, bool_or(NOT lacked_patient) OVER (PARTITION BY content) AS has_clean_twin FROM hashed
)
SELECT
    record_id, device_id, start_text AS session_start_utc, _source_file, patient_key,
    CASE WHEN NOT wins OR has_clean_twin THEN 'superseded' WHEN is_valid THEN 'in_silver' ELSE 'filtered' END AS outcome
FROM uploads
WHERE lacked_patient
UNION ALL
SELECT
    record_id, device_id, start_text, _source_file, NULL,
    if(_dq_non_null_device_id AND _dq_session_end_after_start AND _dq_ahi_non_negative AND _dq_duration_plausible,
        'no_holder', 'not_repairable')
FROM judged_records
WHERE NOT _dq_passed
