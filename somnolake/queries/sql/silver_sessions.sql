-- uses: kept_uploads
SELECT COLUMNS(lambda name: NOT starts_with(name, '_dq_') AND name NOT IN ('patient_id', 'events', 'place', 'wins', 'is_valid'))
FROM kept_uploads
