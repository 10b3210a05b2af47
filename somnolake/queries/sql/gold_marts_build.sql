-- uses: rolling_ahi, fleet_health
SELECT
    session_start_utc::DATE AS session_date,
    count(*) AS compliance_rows,
    count(*) FILTER (duration_minutes >= 240) AS compliant_rows,
    count(*) AS trend_rows,
    max(ahi_7night_avg) AS max_ahi_7night_avg,
    count(*) FILTER (session_start_utc = last_session_start_utc) AS devices_last_seen
FROM rolling_ahi
JOIN fleet_health USING (device_id)
GROUP BY ALL
