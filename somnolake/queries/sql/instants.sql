-- uses: timed_records
-- Every readable time text in the raw records, with its instant in UTC.
WITH texts AS (
    SELECT unnest([session_start_utc, session_end_utc, source_export_ts_utc]) AS text FROM timed_records
    UNION
    SELECT unnest(events).event_timestamp_utc FROM timed_records
), parts AS (
    SELECT text, regexp_extract(
        trim(text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS p
    FROM texts
)
SELECT
    text,
    TRY_CAST(trim(p.day || ' ' || p.clock) AS TIMESTAMP)
        - to_minutes(if(p.sign = '-', -1, 1) * (('0' || p.hours)::INT * 60 + ('0' || p.minutes)::INT)) AS instant
FROM parts
