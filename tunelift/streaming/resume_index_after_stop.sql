-- uses: classified_uploads, valid_events
SELECT video_id, event_no, title, channel_id, music_category, n_events, first_received_at
FROM classified_uploads
JOIN (SELECT video_id, count(*) AS n_events, min(received_at) AS first_received_at FROM valid_events GROUP BY ALL)
    USING (video_id)
