-- uses: classified_uploads
WITH passing AS (
    SELECT *, floor(epoch(published_at) / 21600)::BIGINT AS bucket
    FROM classified_uploads
    WHERE total_subscribers >= 1000
), cells AS (
    SELECT bucket, unnest([0, 1, 2]) AS music_category
    FROM (SELECT unnest(generate_series(min(bucket), max(bucket))) AS bucket FROM passing)
)
SELECT
    to_timestamp(bucket * 21600) AS bucket_start,
    music_category,
    count(video_id) AS n_uploads,
    count(DISTINCT channel_id) AS n_channels,
    (sum(count(video_id)) OVER (PARTITION BY music_category ORDER BY bucket))::BIGINT AS running_uploads
FROM cells LEFT JOIN passing USING (bucket, music_category)
GROUP BY bucket, music_category
