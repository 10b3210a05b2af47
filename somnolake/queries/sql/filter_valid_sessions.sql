-- uses: judged_records
SELECT record_id, device_id, start_at AS session_start_utc, duration_minutes, ahi, avg_spo2_pct
FROM judged_records
WHERE end_at > start_at AND duration_minutes > 0 AND (isnan(ahi) OR ahi >= 0) AND _dq_spo2_in_range
