-- uses: kept_uploads
WITH bands AS (
    SELECT
        patient_key,
        date_trunc('month', session_start_utc)::DATE AS month,
        quantile_disc(ahi, 0.5) AS middle,
        CASE WHEN middle < 5 THEN 'normal' WHEN middle < 15 THEN 'mild' WHEN middle < 30 THEN 'moderate' ELSE 'severe' END
            AS band
    FROM kept_uploads
    WHERE isfinite(ahi)
    GROUP BY 1, 2
), moves AS (
    SELECT a.month AS from_month, a.band AS from_band, coalesce(b.band, 'no_data') AS to_band, count(*) AS patients
    FROM bands a
    LEFT JOIN bands b ON a.patient_key = b.patient_key AND b.month = a.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, patients / sum(patients) OVER (PARTITION BY from_month, from_band) AS patient_share FROM moves
