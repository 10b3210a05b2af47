-- uses: landed_records
-- Bronze once the daily job has ingested the landed files in two runs.
SELECT * REPLACE (timezone('UTC', _ingested_at_utc) AS _ingested_at_utc) FROM device_sessions
UNION ALL
SELECT
    * EXCLUDE (file_name, landed_at_utc, object),
    if(landed_at_utc < '2026-04-08 05:00:00', '2026-04-08 05:00:00', '2026-04-17 05:00:00')::TIMESTAMP,
    'landing'
FROM landed_records
