-- uses: landed_records
WITH widened AS (
    SELECT schema_version, NULL AS firmware, false AS is_new, false AS has_extras FROM device_sessions
    UNION ALL
    SELECT
        schema_version,
        json_extract_string(object, '$.firmware_version'),
        true,
        NOT list_has_all((SELECT list(DISTINCT field_name) || ['firmware_version'] FROM export_fields), json_keys(object))
    FROM landed_records
)
SELECT
    coalesce(schema_version, '(none)') AS schema_version,
    coalesce(firmware, '(none)') AS firmware_version,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (has_extras) AS rows_with_extras
FROM widened
GROUP BY 1, 2
