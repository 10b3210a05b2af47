SELECT
    device_id,
    count(*) AS record_count,
    count(DISTINCT record_id) AS distinct_records,
    count(*) FILTER (events IS NULL) AS null_event_lists,
    coalesce(sum(len(events)), 0)::BIGINT AS event_count,
    coalesce(sum(duration_minutes), 0)::BIGINT AS total_minutes
FROM device_sessions
GROUP BY ALL
