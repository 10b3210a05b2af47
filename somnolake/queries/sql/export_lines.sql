-- The non-blank lines of the landed files, with the parsed object where the line is one.
WITH numbered AS (
    SELECT
        file_name,
        timezone('UTC', landed_at_utc) AS landed_at_utc,
        generate_subscripts(lines, 1)::INT AS line_no,
        unnest(lines) AS raw_line
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM export_files)
)
SELECT *, if(json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT', TRY_CAST(raw_line AS JSON), NULL) AS object
FROM numbered
WHERE regexp_matches(raw_line, '\S')
