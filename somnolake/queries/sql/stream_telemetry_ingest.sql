-- uses: valid_messages
SELECT DISTINCT * EXCLUDE (message_id, received_at_utc) FROM valid_messages
