-- The live messages, with their times in UTC.
SELECT * REPLACE (
    timezone('UTC', event_timestamp_utc) AS event_timestamp_utc, timezone('UTC', received_at_utc) AS received_at_utc
)
FROM device_telemetry
