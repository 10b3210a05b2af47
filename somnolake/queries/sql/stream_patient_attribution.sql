-- uses: stream_telemetry_ingest, handover_history_merge
SELECT
    coalesce(patient_key, 'unassigned') AS patient_key,
    event_timestamp_utc::DATE AS event_date,
    count(*) AS event_count,
    count(DISTINCT e.device_id) AS device_count,
    min(spo2_min_pct) FILTER (isfinite(spo2_min_pct)) AS lowest_spo2_pct
FROM stream_telemetry_ingest e
LEFT JOIN handover_history_merge h ON h.device_id = e.device_id
    AND event_timestamp_utc >= valid_from_utc AND event_timestamp_utc < coalesce(valid_to_utc, 'infinity')
WHERE event_type IS DISTINCT FROM 'heartbeat'
GROUP BY 1, 2
