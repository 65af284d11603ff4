-- uses: new_sightings, video_durations, recognition_outcomes
SELECT
    video_id,
    channel_id,
    published_at,
    duration_seconds,
    coalesce(outcome, 'pending') AS music_status,
    heard.title AS track_title
FROM (FROM new_sightings QUALIFY poll_id = min(poll_id) OVER (PARTITION BY video_id))
JOIN video_durations USING (video_id)
LEFT JOIN (FROM recognition_outcomes WHERE is_latest) AS heard USING (video_id)
WHERE is_short
