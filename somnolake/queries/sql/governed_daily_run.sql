-- uses: raw_records = records_of_kept_patients, kept_uploads = amended_uploads, rolling_ahi, silver_events
WITH voids AS (
    SELECT device_id, timezone('UTC', session_start_utc) AS session_start_utc
    FROM session_amendments
    WHERE amendment_type = 'void'
), raw AS (
    SELECT
        sha256(patient_id || 'fixture-salt') AS patient_key,
        count(*) AS bronze_rows,
        count(*) FILTER (NOT _dq_passed) AS quarantine_rows,
        bool_or(_dq_passed)::BIGINT AS vault_rows
    FROM judged_records
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
), sessions AS (
    SELECT
        patient_key,
        count(*) AS session_rows,
        sum(duration_minutes)::BIGINT AS total_minutes,
        count(*) FILTER (duration_minutes >= 240) AS compliant_sessions,
        sum(ahi_7night_avg) AS trend_total
    FROM rolling_ahi
    GROUP BY ALL
), kept_events AS (
    SELECT patient_key, count(*) AS event_rows
    FROM silver_events ANTI JOIN voids USING (device_id, session_start_utc)
    GROUP BY ALL
)
SELECT raw.*, coalesce(COLUMNS('session_rows|event_rows|total_minutes|compliant_sessions|trend_total'), 0)
FROM raw LEFT JOIN sessions USING (patient_key) LEFT JOIN kept_events USING (patient_key)
