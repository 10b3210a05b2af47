-- uses: kept_uploads
WITH marked AS (
    SELECT *, session_start_utc > INTERVAL 30 MINUTES + max(session_end_utc) OVER (
        PARTITION BY patient_key, device_id ORDER BY session_start_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM kept_uploads
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_key, device_id ORDER BY session_start_utc) AS n
    FROM marked
)
SELECT
    patient_key, device_id,
    min(session_start_utc) AS stretch_start_utc,
    max(session_end_utc) AS stretch_end_utc,
    count(*) AS fragment_count,
    sum(duration_minutes)::BIGINT AS used_minutes,
    sum(ahi * duration_minutes) FILTER (isfinite(ahi)) / sum(duration_minutes) FILTER (isfinite(ahi)) AS ahi
FROM numbered
GROUP BY patient_key, device_id, n
