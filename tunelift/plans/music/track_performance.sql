-- uses: uploads, readings
SELECT
    nfc_title AS track_title,
    nfc_artist AS track_artist,
    count(*) AS n_uploads,
    count(DISTINCT uploads.channel_id) AS n_channels,
    min(published_at) AS first_used_at,
    count(view_count) AS n_measured,
    coalesce(sum(view_count), 0)::BIGINT AS total_views,
    median(view_count) AS median_views,
    sum(like_count + comment_count) FILTER (like_count >= 0 AND comment_count >= 0)
        / nullif(sum(view_count) FILTER (like_count >= 0 AND comment_count >= 0), 0) AS engagement_rate
FROM uploads LEFT JOIN readings ON readings.video_id = uploads.video_id AND is_latest
WHERE has_track
GROUP BY nfc_title, nfc_artist
