-- uses: history_videos
SELECT
    day_of_week, hour,
    count(video_id) AS n_videos,
    count(*) FILTER (music_track = 2) AS n_chart_music,
    median(views) AS median_views,
    geomean((views + 1) / (total_subscribers + 1)) AS reach
FROM (SELECT range // 24 + 1 AS day_of_week, range % 24 AS hour FROM range(168))
LEFT JOIN history_videos USING (day_of_week, hour)
GROUP BY day_of_week, hour
