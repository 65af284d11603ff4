-- uses: decoded_messages
SELECT event_no, received_at, reason, payload FROM decoded_messages WHERE reason IS NOT NULL
