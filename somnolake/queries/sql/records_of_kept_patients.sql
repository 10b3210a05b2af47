-- uses: records_after_one_run, erased_patients
SELECT * FROM records_after_one_run
WHERE patient_id IS NULL OR sha256(patient_id || 'fixture-salt') NOT IN (FROM erased_patients)
