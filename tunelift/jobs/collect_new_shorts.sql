-- uses: new_sightings, channel_lookups, video_durations, recognition_outcomes
SELECT
    video_id, seen.title, description,
    strftime(timezone('UTC', published_at), '%Y-%m-%dT%H:%M:%S+00:00') AS published_at,
    channel_lookups.channel_id, channel_name,
    coalesce(total_subscribers, 0) AS total_subscribers,
    coalesce(total_views, 0) AS total_views,
    coalesce(outcome, 'error') AS music_status,
    heard.title AS track_title, artist AS track_artist, album AS track_album, release_date AS track_release_date,
    'https://video.example/watch?v=' || video_id AS video_url
FROM (FROM new_sightings QUALIFY poll_id = min(poll_id) OVER (PARTITION BY video_id)) AS seen
JOIN channel_lookups USING (run_id)
JOIN video_durations USING (video_id)
LEFT JOIN (FROM recognition_outcomes WHERE is_latest) AS heard USING (video_id)
WHERE is_short
