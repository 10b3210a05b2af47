-- Bronze as of 2026-03-25 and as of now, side by side. A prefix on the ids keeps the two states apart.
SELECT * REPLACE (
    state || device_id AS device_id,
    state || patient_id AS patient_id,
    timezone('UTC', _ingested_at_utc) AS _ingested_at_utc
)
FROM (SELECT *, unnest(['old', 'new']) AS state FROM device_sessions)
WHERE state = 'new' OR timezone('UTC', _ingested_at_utc) < '2026-03-25'
