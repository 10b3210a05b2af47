-- uses: clean_uploads
-- The silver sessions after a full run and an increment, which judges all that the full run did not let through.
WITH verdicts AS (
    SELECT
        coalesce(avg((NOT _dq_passed)::INT) FILTER (_source_file != 'landing'), 0) <= 0.1 AS first_passed,
        coalesce(avg((NOT _dq_passed)::INT) FILTER (_source_file = 'landing'), 0) <= 0.1 AS landed_pass,
        coalesce(avg((NOT _dq_passed)::INT), 0) <= 0.1 AS all_pass
    FROM judged_records
)
SELECT clean_uploads.*
FROM clean_uploads, verdicts
WHERE if(first_passed, landed_pass OR _source_file != 'landing', all_pass)
QUALIFY place = min(place) OVER (PARTITION BY device_id, session_start_utc) AND is_valid
