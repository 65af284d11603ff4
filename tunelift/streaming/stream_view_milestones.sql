SELECT video_id, milestone, channel_id, read_at AS reached_at, view_count
FROM (SELECT *, unnest([1000, 10000, 100000, 1000000])::BIGINT AS milestone FROM video_stats)
WHERE view_count >= milestone
QUALIFY row_number() OVER (PARTITION BY video_id, milestone ORDER BY read_at, reading_id) = 1
