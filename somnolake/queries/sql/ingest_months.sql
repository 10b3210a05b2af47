-- uses: raw_records
-- What bronze holds for each month of ingestion, however its files are cut.
SELECT
    date_trunc('month', _ingested_at_utc)::DATE AS ingest_month,
    ingest_month < DATE '2026-03-01' AS compacted,
    count(*) AS row_count,
    count(DISTINCT _ingested_at_utc) AS load_count,
    count(DISTINCT _source_file) AS source_files,
    coalesce(sum(len(events)), 0)::BIGINT AS event_count
FROM raw_records
GROUP BY ALL
