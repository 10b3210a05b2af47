-- uses: clean_uploads
SELECT
    patient_id,
    patient_key,
    if(min(_ingested_at_utc) < '2026-02-01', TIMESTAMP '2026-02-01', TIMESTAMP '2026-04-01') AS _created_at_utc
FROM clean_uploads
GROUP BY ALL
