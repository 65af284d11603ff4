-- uses: valid_events
SELECT
    window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY count(DISTINCT video_id) DESC, nfc_title, nfc_artist
    ) AS position,
    nfc_title AS track_title,
    nfc_artist AS track_artist,
    count(DISTINCT video_id) AS n_videos,
    count(DISTINCT channel_id) AS n_channels
FROM (
    SELECT *, to_timestamp((floor(epoch(published_at) / 21600) - unnest([0, 1, 2, 3])) * 21600) AS window_start
    FROM valid_events
    WHERE has_track
)
GROUP BY window_start, nfc_title, nfc_artist
QUALIFY position <= 10
