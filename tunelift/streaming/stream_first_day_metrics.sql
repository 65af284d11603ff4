-- uses: valid_events
SELECT
    valid_events.video_id, published_at,
    count(DISTINCT reading_id) AS n_readings,
    max(view_count) AS max_views,
    max(like_count) AS max_likes,
    max(read_at) AS last_read_at
FROM valid_events
LEFT JOIN video_stats ON video_stats.video_id = valid_events.video_id
    AND view_count >= 0
    AND read_at BETWEEN published_at AND published_at + INTERVAL 24 HOURS
GROUP BY valid_events.video_id, published_at
