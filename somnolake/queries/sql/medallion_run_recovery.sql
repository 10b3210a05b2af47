-- uses: records_of_passed_runs
WITH uploads AS (
    SELECT
        *,
        duration_minutes IS NOT NULL AND ahi IS NOT NULL AND _dq_spo2_in_range AND 1 = row_number() OVER (
            PARTITION BY device_id, start_at
            ORDER BY _ingested_at_utc DESC, exported_at DESC NULLS LAST, record_id DESC NULLS LAST, _source_file DESC,
                duration_minutes DESC, ahi DESC, avg_spo2_pct DESC, end_at DESC, patient_id DESC
        ) AS in_silver
    FROM records_of_passed_runs
    WHERE _dq_passed
)
SELECT
    sha256(patient_id || 'fixture-salt') AS patient_key,
    min(first_run) AS _created_at_utc,
    count(*) FILTER (in_silver) AS session_rows,
    sum(greatest(len(events), 1))::BIGINT AS event_rows,
    count(*) FILTER (in_silver AND duration_minutes >= 240) AS compliant_sessions
FROM uploads
GROUP BY ALL
