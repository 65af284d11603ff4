-- uses: history_videos, classified_uploads, readings
WITH changes AS (
    SELECT classified_uploads.*, view_count, like_count, comment_count
    FROM classified_uploads JOIN readings USING (video_id)
    WHERE is_latest AND read_at >= published_at + INTERVAL 168 HOURS
)
SELECT
    video_id,
    IF(stored.line_no IS NULL, changes.channel_id, stored.channel_id) AS channel_id,
    coalesce(stored.published_at, changes.published_at) AS published_at,
    coalesce(stored.total_subscribers, changes.total_subscribers) AS total_subscribers,
    coalesce(music_track, music_category) AS music_track,
    coalesce(view_count, views) AS video_nviews,
    IF(like_count >= 0, like_count, likes) AS video_nlikes,
    IF(comment_count >= 0, comment_count, comments) AS video_ncomments,
    CASE WHEN event_no IS NULL THEN 'kept' WHEN stored.line_no IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM history_videos AS stored FULL JOIN changes USING (video_id)
