-- uses: stream_telemetry_ingest
WITH paused AS (
    SELECT *, event_timestamp_utc - lag(event_timestamp_utc) OVER of_same_type AS pause
    FROM stream_telemetry_ingest
    WINDOW of_same_type AS (PARTITION BY device_id, event_type ORDER BY event_timestamp_utc)
)
SELECT
    device_id,
    max(event_timestamp_utc) AS last_event_utc,
    count(*) AS event_count,
    first(spo2_min_pct ORDER BY event_timestamp_utc DESC, spo2_min_pct) FILTER (isfinite(spo2_min_pct)) AS last_spo2_pct,
    count(*) FILTER (event_type = 'heartbeat' AND pause > INTERVAL 45 MINUTES AND pause <= INTERVAL 4 HOURS)
        AS disconnect_count,
    last_event_utc < TIMESTAMP '2026-04-01' - INTERVAL 72 HOURS AS is_silent
FROM paused
GROUP BY 1
