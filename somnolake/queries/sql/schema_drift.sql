-- uses: export_fields
WITH drift AS (
    SELECT file_name, line_no, field_name, if(found IS NULL, 'missing', 'mistyped') AS drift_kind
    FROM export_fields
    WHERE found IS NULL OR mistyped
    UNION
    SELECT *, 'unknown'
    FROM (SELECT file_name, line_no, unnest(json_keys(object)) AS field_name FROM export_lines)
    WHERE field_name NOT IN (SELECT field_name FROM export_fields)
)
SELECT
    if(json_type(object, '$.schema_version') = 'VARCHAR', object ->> 'schema_version', '(none)') AS schema_version,
    field_name,
    drift_kind,
    count(*) AS line_count,
    count(DISTINCT file_name) AS file_count,
    min(landed_at_utc) AS first_landed_utc
FROM drift
JOIN export_lines USING (file_name, line_no)
GROUP BY ALL
