-- uses: raw_records
WITH days AS (
    SELECT
        _ingested_at_utc::DATE AS ingest_date,
        count(*) AS row_count,
        min(epoch_us(_ingested_at_utc)) AS first_run,
        max(epoch_us(_ingested_at_utc)) AS last_run
    FROM raw_records
    GROUP BY ALL
)
SELECT
    ingest_date, row_count,
    quantile_disc(row_count, 0.5) OVER (ORDER BY ingest_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_row_count,
    (first_run - lag(last_run) OVER (ORDER BY ingest_date)) / 3600e6 AS hours_since_previous,
    coalesce(hours_since_previous > 30, false) AS is_late,
    coalesce(2 * row_count < usual_row_count, false) AS is_thin
FROM days
