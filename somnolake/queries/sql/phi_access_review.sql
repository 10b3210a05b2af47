-- uses: reidentify_audited
WITH dated AS (SELECT *, date_trunc('quarter', requested_at_utc)::DATE AS review_quarter FROM reidentify_audited)
SELECT
    requested_by, review_quarter,
    count(*) AS request_count,
    count(*) FILTER (outcome = 'resolved') AS resolved_count,
    count(*) FILTER (outcome = 'denied') AS denied_count,
    count(*) FILTER (outcome = 'unknown_key') AS unknown_count,
    count(DISTINCT patient_id) AS patients_revealed,
    max((
        SELECT count(*) FROM dated b
        WHERE b.requested_by = a.requested_by AND b.review_quarter = a.review_quarter
            AND b.requested_at_utc <= a.requested_at_utc AND b.requested_at_utc > a.requested_at_utc - INTERVAL 24 HOURS
    )) AS peak_24h
FROM dated a
GROUP BY 1, 2
