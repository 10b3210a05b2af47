-- uses: raw_records = records_after_one_run, kept_uploads = uploads_past_the_gate, ahi_trend
SELECT * FROM ahi_trend
