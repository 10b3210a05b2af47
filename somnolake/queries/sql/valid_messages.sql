-- uses: messages
SELECT * FROM messages
WHERE device_id IS NOT NULL AND event_id IS NOT NULL
    AND event_timestamp_utc BETWEEN received_at_utc - INTERVAL 168 HOURS AND received_at_utc + INTERVAL 1 HOUR
