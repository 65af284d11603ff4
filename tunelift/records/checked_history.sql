-- Every history row, flattened, with its known counts and its problem.
WITH flat AS (
    SELECT
        line_no, video_id, title, description, music_track, unnest(channel_info),
        CASE WHEN regexp_full_match(
            published_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
        ) THEN try_cast(published_at AS TIMESTAMPTZ) END AS published_at,
        CASE WHEN video_nviews >= 0 THEN video_nviews END AS views,
        CASE WHEN video_nlikes >= 0 THEN video_nlikes END AS likes,
        CASE WHEN video_ncomments >= 0 THEN video_ncomments END AS comments
    FROM video_history
)
SELECT
    *,
    timezone('UTC', published_at) AS utc,
    year(utc) AS year, month(utc) AS month, dayofweek(utc) + 1 AS day_of_week, hour(utc) AS hour,
    CASE
        WHEN published_at IS NULL THEN 'bad_published_at'
        WHEN coalesce(total_subscribers, -1) < 0 THEN 'bad_subscribers'
        WHEN coalesce(music_track, -1) NOT IN (0, 1, 2) THEN 'bad_music_track'
    END AS problem
FROM flat
