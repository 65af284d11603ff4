-- uses: valid_events
SELECT
    channel_id,
    published_on AS day,
    count(DISTINCT video_id) AS n_videos,
    count(DISTINCT video_id) FILTER (has_track) AS n_with_track,
    max(total_subscribers) AS max_subscribers,
    max(published_at) AS last_published_at
FROM valid_events
WHERE channel_id IS NOT NULL
GROUP BY channel_id, published_on
