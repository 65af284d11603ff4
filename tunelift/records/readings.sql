-- One row per video and moment, and whether it is the video's latest.
SELECT *, read_at = max(read_at) OVER (PARTITION BY video_id) AS is_latest
FROM video_stats
WHERE view_count >= 0
QUALIFY row_number() OVER (PARTITION BY video_id, read_at ORDER BY reading_id DESC) = 1
