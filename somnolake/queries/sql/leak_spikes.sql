-- uses: kept_uploads
SELECT
    device_id, session_start_utc, patient_key, leak_rate_avg_lpm,
    quantile_disc(leak_rate_avg_lpm, 0.5) OVER earlier AS baseline_lpm,
    leak_rate_avg_lpm > leak_limit_lpm AS over_limit
FROM kept_uploads
LEFT JOIN device_models USING (device_model)
WHERE isfinite(leak_rate_avg_lpm)
WINDOW earlier AS (
    PARTITION BY patient_key, device_id ORDER BY session_start_utc ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier >= 5 AND leak_rate_avg_lpm > 2 * baseline_lpm
