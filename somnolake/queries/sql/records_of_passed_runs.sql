-- uses: raw_records = records_after_two_runs, judged_records
-- The judged records that some run let through its gate, with the clock of the first such run.
WITH passed_runs AS (
    SELECT clock
    FROM (VALUES (TIMESTAMP '2026-04-08 05:00:00'), (TIMESTAMP '2026-04-17 05:00:00')) runs(clock)
    JOIN judged_records ON _source_file != 'landing' OR _ingested_at_utc <= clock
    GROUP BY clock
    HAVING count(*) FILTER (NOT _dq_passed) <= 0.10 * count(*)
)
SELECT *, (SELECT min(clock) FROM passed_runs WHERE _source_file != 'landing' OR _ingested_at_utc <= clock) AS first_run
FROM judged_records
WHERE first_run IS NOT NULL
