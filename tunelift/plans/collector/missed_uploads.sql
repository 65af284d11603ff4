-- uses: listed_videos, channel_lookups
SELECT
    video_id,
    arg_min(listed_videos.channel_id, poll_id) AS channel_id,
    min(published_at) AS published_at,
    min(polled_at) AS first_listed_at,
    count(DISTINCT poll_id) AS n_polls
FROM listed_videos JOIN channel_lookups USING (run_id)
WHERE published_at > started_at
GROUP BY video_id
HAVING min(place) > 1
