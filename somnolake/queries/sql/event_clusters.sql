-- uses: events_conformed
WITH marked AS (
    SELECT *, event_timestamp_utc > lag(event_timestamp_utc) OVER in_order + INTERVAL 300 SECONDS AS opens
    FROM events_conformed
    WHERE in_session
    WINDOW in_order AS (PARTITION BY device_id, session_start_utc ORDER BY event_timestamp_utc)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id, session_start_utc ORDER BY event_timestamp_utc) AS n
    FROM marked
)
SELECT
    device_id, session_start_utc,
    min(event_timestamp_utc) AS cluster_start_utc,
    max(event_timestamp_utc) AS cluster_end_utc,
    count(*) AS event_count,
    min(spo2_min_pct) FILTER (isfinite(spo2_min_pct)) AS lowest_spo2_pct
FROM numbered
GROUP BY device_id, session_start_utc, n
