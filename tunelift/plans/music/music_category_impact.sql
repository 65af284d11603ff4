-- uses: history_videos
WITH summary AS (
    SELECT
        metric,
        music_track AS music_category,
        count(*) AS n_videos,
        sum(value)::BIGINT AS total,
        avg(value) AS mean_value,
        median(value) AS median_value,
        avg(ln(value + 1)) AS mean_log
    FROM history_videos UNPIVOT (value FOR metric IN (views, likes, comments))
    GROUP BY metric, music_track
)
SELECT summary.* EXCLUDE (mean_log), exp(summary.mean_log - silent.mean_log) AS lift
FROM summary LEFT JOIN summary AS silent ON silent.metric = summary.metric AND silent.music_category = 0
