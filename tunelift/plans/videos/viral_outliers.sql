-- uses: history_videos
SELECT
    video_id, channel_id, published_at, music_track AS music_category, views,
    median(views) OVER recent AS baseline_views,
    views / baseline_views AS multiple
FROM history_videos
WHERE channel_id IS NOT NULL
WINDOW recent AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND baseline_views > 0 AND views >= 10 * baseline_views
