-- The records whose time texts are to be read.
SELECT * FROM raw_records
