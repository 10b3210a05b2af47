-- uses: patient_nights
WITH reported AS (
    SELECT
        *,
        therapy_night >= DATE '2026-03-02' AS is_recent,
        therapy_night - (row_number() OVER (PARTITION BY patient_key, compliant_night ORDER BY therapy_night))::INT AS run,
        sum(compliant_night) OVER (
            PARTITION BY patient_key ORDER BY therapy_night RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
        ) AS compliant_in_period
    FROM patient_nights
    WHERE therapy_night <= '2026-03-31'
)
SELECT
    patient_key,
    min(therapy_night) AS first_night,
    max(therapy_night) AS last_night,
    count(*)::INT AS nights_used,
    max(streak)::INT AS longest_streak,
    min(therapy_night) FILTER (compliant_in_period >= 21) AS first_adherent_date,
    (count(*) FILTER (is_recent AND compliant_night = 1))::INT AS compliant_nights_30d,
    avg(ahi) FILTER (is_recent) AS mean_ahi_30d,
    compliant_nights_30d >= 21 AS is_adherent
FROM (SELECT *, sum(compliant_night) OVER (PARTITION BY patient_key, compliant_night, run) AS streak FROM reported)
GROUP BY 1
