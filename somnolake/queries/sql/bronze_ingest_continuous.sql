-- uses: landed_records
SELECT record_id, count(*) AS copies, coalesce(sum(len(events)), 0)::BIGINT AS event_count
FROM landed_records
GROUP BY ALL
