-- uses: clean_uploads
WITH fates AS (
    SELECT _ingested_at_utc, 'quarantined' AS fate, 0 AS events FROM judged_records WHERE NOT _dq_passed
    UNION ALL
    SELECT _ingested_at_utc, if(wins, if(is_valid, 'silver', 'filtered'), 'superseded'), greatest(len(events), 1)
    FROM clean_uploads
)
SELECT
    _ingested_at_utc::DATE AS ingest_date,
    count(*) AS bronze_rows,
    count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'filtered') AS filtered_rows,
    count(*) FILTER (fate = 'silver') AS silver_rows,
    sum(events)::BIGINT AS event_rows
FROM fates
GROUP BY ALL
