-- uses: judged_records
SELECT * EXCLUDE (events, start_at, end_at, exported_at), len(events)::INT AS event_count
FROM judged_records
WHERE NOT _dq_passed
