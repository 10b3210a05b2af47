-- uses: landed_records
SELECT
    if(landed_at_utc < '2026-04-08 05:00:00', '2026-04-08 05:00:00', '2026-04-17 05:00:00')::TIMESTAMP AS _ingested_at_utc,
    device_id,
    count(*) AS row_count,
    coalesce(sum(len(events)), 0)::BIGINT AS event_count
FROM landed_records
GROUP BY ALL
