-- uses: patient_nights, registered_patients
WITH monthly AS (
    SELECT
        *,
        date_trunc('month', therapy_night)::DATE AS report_month,
        sum(compliant_night) OVER (PARTITION BY patient_key, report_month) >= 0.7 * day(last_day(report_month)) AS adherent
    FROM patient_nights
    LEFT JOIN registered_patients USING (patient_key)
)
SELECT
    clinic_id, report_month,
    count(DISTINCT patient_key) AS patients,
    count(*) AS nights_used,
    sum(compliant_night)::BIGINT AS compliant_nights,
    count(DISTINCT patient_key) FILTER (adherent) AS adherent_patients,
    quantile_disc(total_minutes, 0.5) AS median_minutes
FROM monthly
GROUP BY ALL
