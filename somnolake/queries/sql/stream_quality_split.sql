-- uses: raw_records = landed_records, judged_records
SELECT
    file_name,
    count(*) FILTER (_dq_passed) AS clean_rows,
    count(*) FILTER (NOT _dq_passed AND object IS NOT NULL) AS quarantined_rows,
    count(*) FILTER (NOT _dq_passed AND object IS NULL) AS malformed_rows,
    quarantined_rows + malformed_rows > 0.10 * count(_dq_passed) AS over_threshold
FROM export_files
LEFT JOIN judged_records USING (file_name)
GROUP BY 1
