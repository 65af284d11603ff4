-- uses: readings
WITH peaks AS (
    SELECT *, max(view_count) OVER (PARTITION BY video_id ORDER BY read_at) AS peak FROM readings
), gains AS (
    SELECT *, peak - lag(peak, 1, 0) OVER (PARTITION BY video_id ORDER BY read_at) AS gain FROM peaks
), videos AS (
    SELECT channel_id, timezone('UTC', read_at)::DATE AS day, video_id, sum(gain)::BIGINT AS gain
    FROM gains
    GROUP BY ALL
)
SELECT
    channel_id, day,
    count(*) AS n_videos,
    sum(gain)::BIGINT AS views_gained,
    first(video_id ORDER BY gain DESC, video_id) AS top_video_id,
    max(gain) AS top_video_gain
FROM videos
GROUP BY channel_id, day
