-- uses: messages
SELECT
    message_id,
    device_id IS NOT NULL AS _dq_has_device,
    coalesce(
        event_type IN ('obstructive_apnea', 'central_apnea', 'hypopnea', 'rera', 'desaturation', 'heartbeat'), false
    ) AS _dq_known_type,
    coalesce(event_timestamp_utc <= received_at_utc + INTERVAL 1 HOUR, false) AS _dq_not_future,
    duration_seconds IS NULL OR duration_seconds BETWEEN 10 AND 60 AS _dq_duration_in_range,
    coalesce(received_at_utc <= event_timestamp_utc + INTERVAL 1 HOUR, false) AS _dq_prompt,
    _dq_has_device AND _dq_known_type AND _dq_not_future AS _dq_passed
FROM messages
