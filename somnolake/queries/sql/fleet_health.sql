-- uses: kept_uploads
SELECT
    device_id,
    max(session_start_utc) AS last_session_start_utc,
    count(*) AS total_sessions,
    avg(leak_rate_avg_lpm) AS avg_leak_rate_lpm
FROM kept_uploads
GROUP BY ALL
