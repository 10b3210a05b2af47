-- uses: events_conformed
SELECT
    device_id, session_start_utc, patient_key,
    coalesce(list(
        struct_pack(event_id, event_type, event_timestamp_utc, duration_seconds, spo2_min_pct)
        ORDER BY event_timestamp_utc, event_id, event_type, duration_seconds, spo2_min_pct
    ) FILTER (in_session IS NOT NULL), []) AS events,
    count(in_session)::INT AS event_count
FROM kept_uploads
LEFT JOIN events_conformed USING (device_id, session_start_utc, patient_key)
GROUP BY 1, 2, 3
