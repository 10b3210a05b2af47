-- uses: clean_uploads
SELECT
    record_id, patient_key, device_id, session_start_utc,
    e.event_id, e.event_type, instant AS event_timestamp_utc, e.duration_seconds, e.spo2_min_pct
FROM (SELECT * EXCLUDE (events), unnest(if(len(events) > 0, events, [NULL])) AS e FROM clean_uploads)
LEFT JOIN instants ON text = e.event_timestamp_utc
