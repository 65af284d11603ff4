-- uses: history_videos
WITH videos AS (
    SELECT
        ln(total_subscribers + 1) AS total_subscribers,
        CASE WHEN total_views >= 0 THEN ln(total_views + 1) END AS total_views,
        year, month, day_of_week, hour, music_track,
        ln(views + 1) AS views, ln(likes + 1) AS likes, ln(comments + 1) AS comments
    FROM history_videos
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature, metric ORDER BY x)
            + count(*) OVER (PARTITION BY feature, metric, x) / 2 AS rank_x,
        rank() OVER (PARTITION BY feature, metric ORDER BY y)
            + count(*) OVER (PARTITION BY feature, metric, y) / 2 AS rank_y
    FROM videos
    UNPIVOT (y FOR metric IN (views, likes, comments))
    UNPIVOT (x FOR feature IN (total_subscribers, total_views, year, month, day_of_week, hour, music_track))
), pairs AS (
    SELECT feature, unnest(['views', 'likes', 'comments']) AS metric
    FROM unnest(['total_subscribers', 'total_views', 'year', 'month', 'day_of_week', 'hour', 'music_track'])
        AS features (feature)
)
SELECT
    feature, metric,
    count(x) AS n_videos,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(rank_x, rank_y) END AS spearman
FROM pairs LEFT JOIN ranked USING (feature, metric)
GROUP BY feature, metric
