-- uses: kept_uploads
SELECT
    device_id, session_start_utc, ahi,
    len(events)::INT AS event_count,
    floor(len(events) * 6000 / duration_minutes + 0.5) / 100 AS computed_ahi,
    if(isfinite(ahi), ahi - computed_ahi, NULL) AS ahi_gap
FROM kept_uploads
