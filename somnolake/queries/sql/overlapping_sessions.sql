-- uses: kept_uploads
WITH shared AS (
    SELECT
        a.device_id, a.session_start_utc, a.patient_key,
        epoch_us(greatest(a.session_start_utc, b.session_start_utc)) AS shared_from,
        epoch_us(least(a.session_end_utc, b.session_end_utc)) AS shared_to
    FROM kept_uploads a
    JOIN kept_uploads b ON a.patient_key = b.patient_key AND a.device_id != b.device_id
        AND a.session_start_utc < b.session_end_utc AND b.session_start_utc < a.session_end_utc
), covered AS (
    SELECT *, max(shared_to) OVER (
        PARTITION BY device_id, session_start_utc ORDER BY shared_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_to
    FROM shared
)
SELECT
    device_id, session_start_utc, patient_key,
    count(*) AS overlap_count,
    sum(greatest(0, shared_to - greatest(shared_from, covered_to))) / 1e6 AS shared_seconds
FROM covered
GROUP BY ALL
