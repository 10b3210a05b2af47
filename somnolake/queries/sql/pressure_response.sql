-- uses: kept_uploads
WITH steps AS (
    SELECT
        patient_key,
        floor(pressure_avg_cmh2o)::INT AS pressure_cmh2o,
        count(*) AS session_count,
        sum(duration_minutes) / 60 AS therapy_hours,
        weighted_avg(ahi, duration_minutes) AS ahi,
        weighted_avg(if(isfinite(leak_rate_avg_lpm), leak_rate_avg_lpm, NULL), duration_minutes) AS leak_rate_lpm
    FROM kept_uploads
    WHERE isfinite(ahi) AND pressure_avg_cmh2o BETWEEN 4 AND 30
    GROUP BY 1, 2
)
SELECT
    *,
    pressure_cmh2o IS NOT DISTINCT FROM
        min(pressure_cmh2o) FILTER (session_count >= 3 AND ahi < 5) OVER (PARTITION BY patient_key) AS is_lowest_effective
FROM steps
