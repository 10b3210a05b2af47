-- uses: timed_records = raw_records, instants, handover_history_merge
-- Bronze with the device's holder in the place of every missing patient.
SELECT
    r.* REPLACE (timezone('UTC', _ingested_at_utc) AS _ingested_at_utc, coalesce(r.patient_id, holder) AS patient_id),
    r.patient_id IS NULL AS lacked_patient,
    r.session_start_utc AS start_text
FROM device_sessions r
LEFT JOIN instants ON text = r.session_start_utc
LEFT JOIN handover_history_merge h
    ON h.device_id = r.device_id AND instant >= valid_from_utc AND coalesce(instant < valid_to_utc, true)
LEFT JOIN (SELECT DISTINCT patient_id AS holder FROM device_handovers) ON sha256(holder || 'fixture-salt') = patient_key
