-- uses: history_videos
WITH videos AS (
    SELECT
        *,
        year::VARCHAR AS period,
        ['no_music', 'music_base', 'music_top'][music_track + 1] AS sound,
        CASE
            WHEN total_subscribers < 10000 THEN 'small'
            WHEN total_subscribers < 1000000 THEN 'medium'
            ELSE 'large'
        END AS size
    FROM history_videos
)
SELECT
    coalesce(period, 'all') AS year,
    coalesce(sound, 'all') AS music,
    coalesce(size, 'all') AS channel_size,
    count(*) AS n_videos,
    count(DISTINCT channel_id) AS n_channels,
    sum(views)::BIGINT AS views,
    coalesce(sum(likes), 0)::BIGINT AS likes,
    coalesce(sum(comments), 0)::BIGINT AS comments,
    max(videos.views) AS max_views
FROM videos
GROUP BY CUBE (period, sound, size)
HAVING count(*) > 0
