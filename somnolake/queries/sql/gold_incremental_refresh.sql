-- uses: raw_records = records_then_and_now, rolling_ahi
WITH trend AS (
    SELECT state, device_id[4:] AS device_id, session_start_utc, patient_id[4:] AS patient_id, ahi, ahi_7night_avg
    FROM rolling_ahi
)
SELECT
    device_id, session_start_utc,
    CASE WHEN o.state IS NULL THEN 'insert' WHEN n.state IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    o.ahi_7night_avg AS old_ahi_7night_avg,
    n.ahi_7night_avg AS new_ahi_7night_avg
FROM (FROM trend WHERE state = 'old') o
FULL JOIN (FROM trend WHERE state = 'new') n USING (device_id, session_start_utc)
WHERE (o.patient_id, o.ahi, o.ahi_7night_avg) IS DISTINCT FROM (n.patient_id, n.ahi, n.ahi_7night_avg)
