-- uses: kept_uploads, dq_gate_by_batch
WITH remaining AS (
    SELECT * FROM clean_uploads
    WHERE _ingested_at_utc::DATE IN (SELECT ingest_date FROM dq_gate_by_batch WHERE batch_passed)
    QUALIFY place = min(place) OVER (PARTITION BY device_id, session_start_utc) AND is_valid
)
SELECT
    device_id, session_start_utc,
    CASE WHEN old.place IS NULL THEN 'insert' WHEN new.place IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    old.record_id AS old_record_id, old._ingested_at_utc AS old_ingested_at_utc, old.ahi AS old_ahi,
    new.record_id AS new_record_id, new._ingested_at_utc AS new_ingested_at_utc, new.ahi AS new_ahi
FROM kept_uploads old FULL JOIN remaining new USING (device_id, session_start_utc)
WHERE old.place IS DISTINCT FROM new.place
