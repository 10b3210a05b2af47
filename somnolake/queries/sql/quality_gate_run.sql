-- uses: judged_records
SELECT
    count(*) AS total_rows,
    count(*) FILTER (NOT _dq_passed) AS rejected_rows,
    if(total_rows = 0, 0, rejected_rows / total_rows) AS quarantine_rate,
    quarantine_rate <= 0.1 AS gate_passed,
    rejected_rows AS stored_quarantine_rows,
    if(gate_passed, total_rows - rejected_rows, 0) AS stored_clean_rows
FROM judged_records
