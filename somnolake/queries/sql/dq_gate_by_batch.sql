-- uses: judged_records
WITH days AS (
    SELECT _ingested_at_utc::DATE AS ingest_date, count(*) AS total_rows, count(*) FILTER (NOT _dq_passed) AS rejected_rows
    FROM judged_records
    GROUP BY ALL
)
SELECT
    *,
    rejected_rows / total_rows AS batch_rate,
    sum(rejected_rows) OVER (ORDER BY ingest_date) / sum(total_rows) OVER (ORDER BY ingest_date) AS cumulative_rate,
    batch_rate <= 0.1 AS batch_passed,
    cumulative_rate <= 0.1 AS cumulative_passed
FROM days
