-- uses: judged_records
SELECT COLUMNS(lambda name: NOT starts_with(name, '_dq_'))
FROM (SELECT * EXCLUDE (events, start_at, end_at, exported_at), len(events)::INT AS event_count FROM judged_records)
WHERE _dq_passed
