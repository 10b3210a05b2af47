-- uses: raw_records
SELECT * EXCLUDE (patient_id, events), len(events)::INT AS event_count, sha256(patient_id || 'fixture-salt') AS patient_key
FROM raw_records
