-- uses: kept_uploads
-- Sums are in whole millionths, so that the mean is exact before it is rounded half up.
WITH summed AS (
    SELECT *, sum(millionths) OVER week AS total, count(millionths) OVER week AS scored
    FROM (SELECT *, if(isfinite(ahi), round(ahi * 1e6), NULL)::HUGEINT AS millionths FROM kept_uploads)
    WINDOW week AS (
        PARTITION BY patient_key ORDER BY date_trunc('second', session_start_utc)
        RANGE BETWEEN INTERVAL 518400 SECONDS PRECEDING AND CURRENT ROW
    )
)
SELECT *, ((2 * total + 10000 * scored) // nullif(20000 * scored, 0)) / 100 AS ahi_7night_avg FROM summed
