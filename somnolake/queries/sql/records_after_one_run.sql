-- uses: landed_records
-- Bronze once the daily job has ingested all landed files in one run.
SELECT * REPLACE (timezone('UTC', _ingested_at_utc) AS _ingested_at_utc) FROM device_sessions
UNION ALL
SELECT * EXCLUDE (file_name, landed_at_utc, object), TIMESTAMP '2026-04-17 05:00:00', 'landing' FROM landed_records
