-- uses: kept_uploads, registered_patients
SELECT
    coalesce(band, 'unknown') AS age_band,
    coalesce(area, 'unknown') AS postal_area,
    count(DISTINCT patient_key) AS patient_count,
    count(*) AS session_count,
    patient_count < 5 AS at_risk
FROM kept_uploads
LEFT JOIN registered_patients USING (patient_key)
GROUP BY 1, 2
