-- uses: stream_telemetry_ingest, events_conformed
WITH live AS (
    SELECT DISTINCT device_id, event_timestamp_utc::DATE AS event_date, event_id, true AS is_live
    FROM stream_telemetry_ingest
    WHERE event_type IS DISTINCT FROM 'heartbeat'
), exported AS (
    SELECT DISTINCT device_id, event_timestamp_utc::DATE AS event_date, event_id, true AS is_exported
    FROM events_conformed
    WHERE event_id IS NOT NULL
)
SELECT
    device_id, event_date,
    count(*) FILTER (is_live AND is_exported) AS in_both,
    count(*) FILTER (is_live AND is_exported IS NULL) AS live_only,
    count(*) FILTER (is_exported AND is_live IS NULL) AS export_only
FROM (SELECT DISTINCT device_id, event_timestamp_utc::DATE AS event_date FROM stream_telemetry_ingest)
LEFT JOIN (SELECT * FROM live FULL JOIN exported USING (device_id, event_date, event_id)) USING (device_id, event_date)
GROUP BY ALL
