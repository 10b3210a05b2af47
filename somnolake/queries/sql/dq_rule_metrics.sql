-- uses: judged_records
WITH outcomes AS (
    UNPIVOT (SELECT * EXCLUDE (_dq_passed) FROM judged_records) ON COLUMNS('^_dq_') INTO NAME flag VALUE passed
)
SELECT
    _ingested_at_utc::DATE AS ingest_date,
    flag[5:] AS rule_name,
    if(flag = '_dq_spo2_in_range', 'warn', 'error') AS severity,
    count(*) AS checked_rows,
    count(*) FILTER (NOT passed) AS failed_rows,
    count(*) FILTER (NOT passed) / count(*) AS failure_rate,
    count(DISTINCT device_id) FILTER (NOT passed) AS failed_devices
FROM outcomes
GROUP BY ALL
