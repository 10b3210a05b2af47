-- uses: judged_records
SELECT record_id, device_id, session_start_utc, _source_file, COLUMNS('^_dq_') FROM judged_records
