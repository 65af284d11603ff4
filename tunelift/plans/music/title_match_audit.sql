-- uses: uploads, prepare_chart_snapshot
WITH tracks AS (
    SELECT nfc_title AS track_title, nfc_artist AS track_artist, count(*) AS n_uploads
    FROM uploads
    WHERE has_track
    GROUP BY ALL
)
SELECT
    track_title, track_artist, n_uploads,
    count(*) AS n_songs,
    count(*) FILTER (list_has_any(
        [nullif(lower(trim(part, ' ')), '') FOR part IN string_split(track_artist, ', ')],
        [nullif(lower(trim(part, ' ')), '') FOR part IN string_split(nfc_normalize(artists), ', ')]
    )) AS n_songs_same_artist,
    n_songs_same_artist = 0 AS is_doubtful
FROM tracks JOIN prepare_chart_snapshot ON nfc_normalize(name) = track_title
GROUP BY track_title, track_artist, n_uploads
