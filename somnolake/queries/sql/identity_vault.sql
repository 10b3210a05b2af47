-- uses: clean_uploads
SELECT DISTINCT patient_id, patient_key, TIMESTAMP '2026-04-01' AS _created_at_utc FROM clean_uploads
