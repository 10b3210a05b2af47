-- uses: kept_uploads
WITH labelled AS (
    SELECT
        coalesce(m.maker, 'unknown') AS maker,
        coalesce(m.device_model, 'unknown') AS device_model,
        coalesce(nullif(lower(mask_type), ''), 'unknown') AS mask_type,
        device_id, patient_key, leak_rate_avg_lpm, duration_minutes
    FROM kept_uploads s
    LEFT JOIN device_models m ON m.device_model = s.device_model
)
SELECT
    (3 - bit_count(grouping(maker, device_model, mask_type)))::INT AS detail_level,
    maker, device_model, mask_type,
    count(*) AS session_count,
    count(DISTINCT device_id) AS device_count,
    count(DISTINCT patient_key) AS patient_count,
    avg(leak_rate_avg_lpm) FILTER (isfinite(leak_rate_avg_lpm)) AS avg_leak_rate_lpm,
    avg((duration_minutes >= 240)::INT) AS compliant_share
FROM labelled
GROUP BY ROLLUP (maker, device_model, mask_type)
HAVING count(*) > 0
