-- The patients with an approved erasure request.
SELECT DISTINCT sha256(patient_id || 'fixture-salt') AS patient_key
FROM erasure_requests
WHERE approved AND patient_id IS NOT NULL
