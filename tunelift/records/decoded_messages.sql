-- Every message with its fields and the reason why it is no valid event.
-- uses: event_objects
WITH texts AS (
    SELECT
        event_no, received_at, payload, event,
        event ->> 'video_id' AS video_id,
        event ->> 'title' AS title,
        event ->> 'description' AS description,
        event ->> 'published_at' AS published_text,
        event ->> '$.channel_info.channel_id' AS channel_id,
        event ->> '$.channel_info.channel_name' AS channel_name,
        event ->> '$.channel_info.total_subscribers' AS subscribers_text,
        event ->> '$.channel_info.total_views' AS views_text,
        event ->> '$.music_track.title' AS track_title,
        event ->> '$.music_track.artist' AS track_artist,
        event ->> '$.music_track.album' AS track_album,
        event ->> '$.music_track.release_date' AS track_release_date
    FROM event_objects
)
SELECT
    *,
    CASE WHEN regexp_full_match(
        published_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
    ) THEN try_cast(published_text AS TIMESTAMPTZ) END AS published_at,
    CASE WHEN regexp_full_match(subscribers_text, '\d{1,18}') THEN subscribers_text::BIGINT END AS total_subscribers,
    CASE WHEN regexp_full_match(views_text, '\d{1,18}') THEN views_text::BIGINT END AS total_views,
    track_title IS NOT NULL AND track_artist IS NOT NULL AS has_track,
    CASE
        WHEN payload IS NULL OR trim(payload, ' ') = '' THEN 'empty'
        WHEN event IS NULL THEN 'malformed'
        WHEN coalesce(video_id, '') = '' THEN 'no_video_id'
        WHEN published_at IS NULL THEN 'bad_published_at'
        WHEN total_subscribers IS NULL THEN 'bad_subscribers'
    END AS reason
FROM texts
