-- uses: patient_nights
SELECT
    patient_key,
    therapy_night + 1 AS gap_start,
    lead(therapy_night, 1, DATE '2026-04-01') OVER (PARTITION BY patient_key ORDER BY therapy_night) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS missed_nights,
    gap_end = '2026-03-31' AS is_open,
    total_minutes AS minutes_before
FROM patient_nights
WHERE therapy_night <= '2026-03-31'
QUALIFY missed_nights >= 3
