-- uses: classified_uploads
SELECT video_id, nfc_title AS title_normalized, nfc_artist AS artist_normalized, music_category
FROM classified_uploads
