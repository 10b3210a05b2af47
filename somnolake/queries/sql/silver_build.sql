-- uses: vault_refresh, kept_uploads, silver_events
SELECT
    patient_key,
    (SELECT count(*) FROM kept_uploads s WHERE s.patient_key = v.patient_key) AS session_rows,
    (SELECT min(session_start_utc) FROM kept_uploads s WHERE s.patient_key = v.patient_key) AS first_start_utc,
    (SELECT max(session_start_utc) FROM kept_uploads s WHERE s.patient_key = v.patient_key) AS last_start_utc,
    (SELECT count(*) FROM silver_events e WHERE e.patient_key = v.patient_key) AS event_rows,
    (SELECT count(event_timestamp_utc) FROM silver_events e WHERE e.patient_key = v.patient_key) AS timed_event_rows
FROM vault_refresh v
