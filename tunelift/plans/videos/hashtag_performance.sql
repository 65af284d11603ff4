-- uses: history_videos
WITH texts AS (
    SELECT video_id, nfc_normalize(unnest([title, description])) AS text FROM history_videos
), tags AS (
    SELECT DISTINCT video_id, lower(unnest(regexp_extract_all(text, '#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag
    FROM texts
)
SELECT
    hashtag,
    count(*) AS n_videos,
    count(DISTINCT channel_id) AS n_channels,
    sum(views)::BIGINT AS total_views,
    geomean((views + 1) / (total_subscribers + 1)) AS reach,
    count(*) FILTER (music_track = 2) / count(*) AS chart_music_share
FROM tags JOIN history_videos USING (video_id)
GROUP BY hashtag
HAVING n_videos >= 5
