-- uses: kept_uploads
SELECT s.device_id, session_start_utc, patient_key, duration_minutes, ahi, consent_id
FROM kept_uploads s
JOIN patient_consents c ON c.patient_id = s.patient_id AND coalesce(c.device_id, s.device_id) = s.device_id
WHERE lower(trim(consent_scope, ' ')) = 'research'
    AND timezone('UTC', valid_from_utc) <= session_start_utc
    AND (valid_to_utc IS NULL OR timezone('UTC', valid_to_utc) > session_start_utc)
QUALIFY 1 = row_number() OVER (
    PARTITION BY s.device_id, session_start_utc ORDER BY consent_version DESC NULLS LAST, consent_id DESC
)
