-- uses: valid_events
WITH events AS (
    SELECT
        video_id,
        (epoch_us(max(published_at) OVER (ORDER BY received_at, event_no)) - epoch_us(published_at)) / 1e6 AS lateness
    FROM valid_events
), videos AS (
    SELECT min(lateness) AS lateness FROM events GROUP BY video_id
)
SELECT
    allowed_seconds,
    (SELECT count(*) FROM events) AS n_events,
    (SELECT count(*) FROM events WHERE lateness > allowed_seconds) AS n_late,
    (SELECT count(*) FROM videos WHERE lateness > allowed_seconds) AS n_videos_lost
FROM unnest([0, 60, 600, 3600, 86400, 604800]) AS delays (allowed_seconds)
