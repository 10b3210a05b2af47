-- uses: bronze_backfill
SELECT * EXCLUDE (events), len(events)::INT AS event_count FROM bronze_backfill
