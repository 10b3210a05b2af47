-- uses: judged_records
SELECT record_id, device_id, start_at AS session_start_utc, end_at AS session_end_utc, exported_at AS source_export_ts_utc
FROM judged_records
