-- uses: patient_nights
WITH reached AS (
    SELECT
        *,
        therapy_night + unnest(range(30))::INT AS period_end,
        min(therapy_night) OVER (PARTITION BY patient_key) AS first_night,
        max(therapy_night) OVER (PARTITION BY patient_key) AS last_night
    FROM patient_nights
)
SELECT
    patient_key, period_end,
    count(*)::INT AS nights_used,
    sum(compliant_night)::INT AS compliant_nights,
    compliant_nights / 30 AS compliant_share,
    compliant_nights >= 21 AS is_adherent,
    period_end - 29 < min(first_night) AS is_partial
FROM reached
WHERE period_end <= last_night
GROUP BY 1, 2
