-- uses: event_objects
WITH objects AS (
    SELECT event_no, '' AS prefix, event AS object FROM event_objects
    UNION ALL SELECT event_no, 'channel_info.', event -> 'channel_info' FROM event_objects
    UNION ALL SELECT event_no, 'music_track.', event -> 'music_track' FROM event_objects
), members AS (
    SELECT DISTINCT event_no, prefix, object, unnest(json_keys(object)) AS key
    FROM objects
    WHERE json_type(object) = 'OBJECT'
)
SELECT
    prefix || key AS path,
    CASE json_type(object, '/' || key)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(DISTINCT event_no) AS n_events,
    min(event_no) AS first_event_no,
    path IN (
        'video_id', 'title', 'description', 'published_at', 'channel_info', 'music_track',
        'channel_info.channel_id', 'channel_info.channel_name',
        'channel_info.total_subscribers', 'channel_info.total_views',
        'music_track.title', 'music_track.artist', 'music_track.album', 'music_track.release_date'
    ) AS is_declared
FROM members
GROUP BY ALL
