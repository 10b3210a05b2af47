-- uses: events_conformed
WITH months AS (
    SELECT patient_key, date_trunc('month', session_start_utc)::DATE AS session_month, sum(duration_minutes) / 60 AS hours
    FROM kept_uploads
    WHERE events IS NOT NULL
    GROUP BY ALL
), typed AS (
    SELECT patient_key, date_trunc('month', session_start_utc)::DATE AS session_month, coalesce(lower(event_type), '') AS kind
    FROM events_conformed
)
SELECT
    patient_key, session_month,
    hours AS therapy_hours,
    count(*) FILTER (kind = 'obstructive_apnea') / hours AS obstructive_index,
    count(*) FILTER (kind = 'central_apnea') / hours AS central_index,
    count(*) FILTER (kind = 'hypopnea') / hours AS hypopnea_index,
    count(*) FILTER (kind = 'rera') / hours AS rera_index,
    count(*) FILTER (kind = 'desaturation') / hours AS desaturation_index,
    count(*) FILTER (kind NOT IN ('obstructive_apnea', 'central_apnea', 'hypopnea', 'rera', 'desaturation')) / hours
        AS other_index
FROM months
LEFT JOIN typed USING (patient_key, session_month)
GROUP BY patient_key, session_month, hours
