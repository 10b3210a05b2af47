WITH settled AS (
    SELECT device_id, patient_id, timezone('UTC', effective_at_utc) AS valid_from_utc
    FROM device_handovers
    WHERE device_id IS NOT NULL AND effective_at_utc IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY device_id, effective_at_utc ORDER BY recorded_at_utc DESC, handover_id DESC)
), changes AS (
    SELECT * FROM settled
    QUALIFY patient_id IS DISTINCT FROM lag(patient_id) OVER (PARTITION BY device_id ORDER BY valid_from_utc)
)
SELECT
    device_id,
    sha256(patient_id || 'fixture-salt') AS patient_key,
    valid_from_utc,
    lead(valid_from_utc) OVER (PARTITION BY device_id ORDER BY valid_from_utc) AS valid_to_utc
FROM changes
QUALIFY patient_id IS NOT NULL
