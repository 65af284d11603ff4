-- uses: uploads, readings
WITH days AS (
    SELECT
        uploads.channel_id,
        published_on AS day,
        count(*) AS n_uploads,
        count(*) FILTER (has_track) AS n_with_track,
        count(view_count) AS n_measured,
        coalesce(sum(view_count), 0)::BIGINT AS views,
        views / nullif(n_measured, 0) AS avg_views
    FROM uploads LEFT JOIN readings ON readings.video_id = uploads.video_id AND is_latest
    WHERE uploads.channel_id IS NOT NULL
    GROUP BY uploads.channel_id, published_on
)
SELECT *, (sum(n_uploads) OVER last_week)::BIGINT AS uploads_7d, (sum(views) OVER last_week)::BIGINT AS views_7d
FROM days
WINDOW last_week AS (PARTITION BY channel_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
