-- uses: patient_nights
SELECT
    patient_key, therapy_night, ahi,
    (count(*) OVER week)::INT AS nights_7d,
    avg(ahi) OVER week AS ahi_mean_7d,
    if(nights_7d > 1, regr_slope(ahi, therapy_night - DATE '2026-01-01') OVER week, NULL) AS ahi_slope_7d,
    ahi - lag(ahi) OVER week AS ahi_change,
    (therapy_night - lag(therapy_night) OVER week)::INT AS days_since_previous
FROM patient_nights
WHERE ahi IS NOT NULL
WINDOW week AS (PARTITION BY patient_key ORDER BY therapy_night RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
