-- uses: stream_telemetry_ingest
WITH drops AS (
    SELECT *, event_timestamp_utc > INTERVAL 10 MINUTES + lag(event_timestamp_utc) OVER in_order AS opens
    FROM stream_telemetry_ingest
    WHERE event_type = 'desaturation' AND isfinite(spo2_min_pct) AND spo2_min_pct < 90
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_timestamp_utc)
)
SELECT
    device_id,
    min(event_timestamp_utc) AS episode_start_utc,
    max(event_timestamp_utc) AS episode_end_utc,
    count(*) AS drop_count,
    min(spo2_min_pct) AS lowest_spo2_pct
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_timestamp_utc) AS n FROM drops)
GROUP BY device_id, n
HAVING count(*) >= 3
