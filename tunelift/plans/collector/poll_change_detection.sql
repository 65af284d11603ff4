-- uses: new_sightings
SELECT
    poll_id, run_id, polled_at, video_id,
    lag(video_id) OVER (PARTITION BY run_id ORDER BY polled_at, poll_id) AS previous_video_id,
    row_number() OVER (PARTITION BY run_id, video_id ORDER BY polled_at, poll_id) > 1 AS is_repeat
FROM new_sightings
QUALIFY video_id IS DISTINCT FROM previous_video_id
