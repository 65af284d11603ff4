-- uses: uploads, channel_lookups
SELECT
    video_id, uploads.channel_id, run_id, facts.channel_name,
    CASE WHEN run_id IS NOT NULL THEN coalesce(facts.total_subscribers, 0) END AS total_subscribers,
    CASE WHEN run_id IS NOT NULL THEN coalesce(facts.total_views, 0) END AS total_views,
    (epoch_us(published_at) - epoch_us(started_at)) // 1000000 AS age_seconds
FROM uploads LEFT JOIN channel_lookups AS facts ON facts.channel_id = uploads.channel_id AND started_at <= published_at
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY started_at DESC, run_id DESC) = 1
