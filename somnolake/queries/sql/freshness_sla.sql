-- uses: clean_uploads
SELECT
    device_id,
    count(*) AS upload_count,
    max(session_end_utc) AS last_session_end_utc,
    max(_ingested_at_utc) AS last_ingested_utc,
    quantile_disc(lag_hours, 0.5) AS median_lag_hours,
    max(lag_hours) AS max_lag_hours,
    count(*) FILTER (lag_hours > 72) AS late_uploads,
    max(_ingested_at_utc) < TIMESTAMP '2026-04-01' - INTERVAL 72 HOURS AS is_stale
FROM (SELECT *, (epoch_us(source_export_ts_utc) - epoch_us(session_end_utc)) / 3600e6 AS lag_hours FROM clean_uploads)
GROUP BY ALL
