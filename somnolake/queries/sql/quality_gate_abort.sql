-- uses: judged_records
WITH runs AS (
    SELECT 1 AS run_no, count(*) AS total_rows, count(*) FILTER (NOT _dq_passed) AS rejected_rows,
        rejected_rows <= 0.10 * total_rows AS gate_passed
    FROM judged_records
    WHERE _ingested_at_utc < '2026-01-01'
    UNION ALL
    SELECT 2, count(*), count(*) FILTER (NOT _dq_passed), count(*) FILTER (NOT _dq_passed) <= 0.02 * count(*)
    FROM judged_records
)
SELECT
    *,
    rejected_rows AS stored_quarantine_rows,
    max(if(gate_passed, total_rows - rejected_rows, 0)) OVER (ORDER BY run_no) AS stored_clean_rows
FROM runs
