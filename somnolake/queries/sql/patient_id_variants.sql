-- uses: clean_uploads
SELECT
    patient_key,
    sha256(upper(trim(patient_id, ' ')) || 'fixture-salt') AS proper_patient_key,
    count(*) AS upload_count,
    (SELECT count(*) FROM clean_uploads p WHERE p.patient_id = upper(trim(v.patient_id, ' '))) AS proper_upload_count
FROM clean_uploads v
WHERE patient_id != upper(trim(patient_id, ' '))
GROUP BY patient_id, patient_key
