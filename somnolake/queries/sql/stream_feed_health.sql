-- uses: messages
WITH judged AS (
    SELECT
        date_trunc('hour', received_at_utc) AS hour_start_utc,
        (epoch_us(received_at_utc) - epoch_us(event_timestamp_utc)) / 1e6 AS delay,
        coalesce(device_id IS NOT NULL AND event_id IS NOT NULL AND delay BETWEEN -3600 AND 7 * 86400, false) AS is_valid
    FROM messages
)
SELECT
    hour_start_utc,
    count(*) AS message_count,
    count(*) FILTER (NOT is_valid) AS rejected_count,
    count(*) FILTER (is_valid AND delay > 3600) AS held_back_count,
    max(delay) FILTER (is_valid) AS max_delay_seconds
FROM judged
GROUP BY ALL
