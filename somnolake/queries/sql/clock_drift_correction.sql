-- uses: stream_telemetry_ingest
WITH readings AS (
    SELECT device_id, event_timestamp_utc::DATE AS day, min(epoch_us(received_at_utc) - epoch_us(event_timestamp_utc)) AS micros
    FROM valid_messages
    WHERE event_type = 'heartbeat'
    GROUP BY ALL
    HAVING micros <= 3600e6
)
SELECT
    e.device_id, event_id,
    event_timestamp_utc AS device_time_utc,
    micros AS offset_micros,
    event_timestamp_utc + to_microseconds(coalesce(micros, 0)) AS corrected_time_utc
FROM stream_telemetry_ingest e
ASOF LEFT JOIN readings r ON r.device_id = e.device_id AND e.event_timestamp_utc::DATE >= r.day
