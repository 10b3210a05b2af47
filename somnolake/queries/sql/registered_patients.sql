-- Each registered patient's pseudonym, clinic, and coarse age and area on 2026-04-01.
SELECT
    sha256(patient_id || 'fixture-salt') AS patient_key,
    clinic_id,
    (20260401 - strftime(birth_date, '%Y%m%d')::INT) // 100000 * 10 AS decade,
    CASE WHEN birth_date > '2026-04-01' THEN NULL WHEN decade >= 90 THEN '90+' ELSE decade || '-' || (decade + 9) END AS band,
    if(regexp_matches(postal_code, '^[0-9]{5}'), postal_code[:3], NULL) AS area
FROM patient_registry
