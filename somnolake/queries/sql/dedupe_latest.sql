-- uses: clean_uploads
SELECT device_id, session_start_utc, record_id, _ingested_at_utc, _source_file FROM clean_uploads WHERE wins
