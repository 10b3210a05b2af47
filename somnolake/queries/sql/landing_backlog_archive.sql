-- uses: landed_records
SELECT
    file_name,
    timezone('UTC', files.landed_at_utc)::DATE AS landing_date,
    if(landing_date < DATE '2026-04-13', 'archive', 'landing') AS location,
    count(records.file_name) AS row_count,
    coalesce(sum(len(events)), 0)::BIGINT AS event_count
FROM export_files files
LEFT JOIN landed_records records USING (file_name)
GROUP BY ALL
