-- uses: kept_uploads
SELECT DISTINCT
    device_id, session_start_utc, patient_key,
    e.event_id, e.event_type, instant AS event_timestamp_utc, e.duration_seconds, e.spo2_min_pct,
    coalesce(instant BETWEEN session_start_utc AND session_end_utc, false) AS in_session
FROM (SELECT * EXCLUDE (events), unnest(events) AS e FROM kept_uploads)
LEFT JOIN instants ON text = e.event_timestamp_utc
WHERE coalesce(e.event_id, e.event_type, instant::TEXT, e.duration_seconds::TEXT, e.spo2_min_pct::TEXT) IS NOT NULL
