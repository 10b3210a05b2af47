-- uses: landed_records
SELECT * EXCLUDE (file_name, landed_at_utc, object) FROM landed_records
