-- uses: history_videos
SELECT
    channel_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY views DESC, video_id) AS position,
    video_id, title, music_track AS music_category, views,
    (likes + comments) / nullif(views, 0) AS engagement_rate,
    views / nullif(sum(views) OVER (PARTITION BY channel_id), 0) AS view_share
FROM history_videos
WHERE channel_id IS NOT NULL
QUALIFY position <= 5
