-- uses: kept_uploads, handover_history_merge
SELECT
    s.device_id, s.session_start_utc, s.patient_key,
    h.patient_key AS holder_key,
    h.valid_from_utc AS held_since_utc,
    CASE WHEN holder_key IS NULL THEN 'unassigned' WHEN holder_key = s.patient_key THEN 'match' ELSE 'mismatch' END AS status
FROM kept_uploads s
LEFT JOIN handover_history_merge h ON h.device_id = s.device_id
    AND s.session_start_utc >= h.valid_from_utc AND s.session_start_utc < coalesce(h.valid_to_utc, 'infinity')
