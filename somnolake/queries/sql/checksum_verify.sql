WITH listed AS (
    SELECT * FROM export_manifest
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_name ORDER BY listed_at_utc DESC, lower(sha256_hex) DESC NULLS LAST, size_bytes DESC NULLS LAST
    )
)
SELECT
    file_name,
    CASE
        WHEN file_text IS NULL THEN 'missing_file'
        WHEN listed_at_utc IS NULL THEN 'unlisted'
        WHEN size_bytes != strlen(file_text) THEN 'size_mismatch'
        WHEN sha256_hex IS NULL THEN 'no_checksum'
        WHEN lower(sha256_hex) != sha256(file_text) THEN 'checksum_mismatch'
        ELSE 'ok'
    END AS status,
    sha256(file_text) AS actual_sha256,
    strlen(file_text) AS actual_bytes
FROM export_files
FULL JOIN listed USING (file_name)
