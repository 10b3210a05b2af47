-- The bronze rows on which the other statements build.
SELECT * REPLACE (timezone('UTC', _ingested_at_utc) AS _ingested_at_utc) FROM device_sessions
