-- The valid events, with their UTC day and their track in NFC.
-- uses: decoded_messages
SELECT
    *,
    timezone('UTC', published_at)::DATE AS published_on,
    nfc_normalize(track_title) AS nfc_title,
    nfc_normalize(track_artist) AS nfc_artist
FROM decoded_messages
WHERE reason IS NULL
