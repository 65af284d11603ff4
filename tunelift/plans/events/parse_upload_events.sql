-- uses: valid_events
SELECT
    event_no, video_id, title, description, published_at, channel_id, channel_name, total_subscribers, total_views,
    CASE
        WHEN json_type(event, '$.music_track') = 'OBJECT' THEN 'recognized'
        WHEN json_type(event, '$.music_track') = 'BOOLEAN' AND (event ->> 'music_track') = 'false' THEN 'none'
        ELSE 'error'
    END AS music_status,
    track_title, track_artist, track_album, track_release_date,
    year(utc) AS year, month(utc) AS month, dayofweek(utc) + 1 AS day_of_week,
    hour(utc) AS hour, minute(utc) AS minute, second(utc) AS second
FROM (SELECT *, timezone('UTC', published_at) AS utc FROM valid_events)
