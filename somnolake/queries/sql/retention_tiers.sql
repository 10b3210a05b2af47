-- uses: judged_records
SELECT
    date_trunc('month', coalesce(start_at, _ingested_at_utc))::DATE AS record_month,
    CASE
        WHEN record_month >= '2026-01-01' THEN 'hot'
        WHEN record_month >= '2025-04-01' THEN 'cool'
        WHEN record_month >= '2020-04-01' THEN 'archive'
        ELSE 'expired'
    END AS tier,
    count(*) AS row_count,
    count(DISTINCT patient_id) AS patient_count,
    coalesce(sum(len(events)), 0)::BIGINT AS event_count
FROM judged_records
GROUP BY 1
