-- uses: stream_telemetry_ingest
SELECT
    device_id,
    date_trunc('hour', event_timestamp_utc) AS hour_start_utc,
    count(*) AS event_count,
    count(*) FILTER (event_type IN ('obstructive_apnea', 'central_apnea')) AS apnea_count,
    count(*) FILTER (event_type = 'desaturation') AS desaturation_count,
    min(spo2_min_pct) FILTER (isfinite(spo2_min_pct)) AS lowest_spo2_pct
FROM stream_telemetry_ingest
WHERE event_type IS DISTINCT FROM 'heartbeat'
GROUP BY ALL
