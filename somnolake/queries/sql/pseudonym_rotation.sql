-- uses: silver_build
SELECT patient_key AS old_patient_key, sha256(patient_id || 'rotated-salt') AS new_patient_key, session_rows, event_rows
FROM silver_build
JOIN vault_refresh USING (patient_key)
