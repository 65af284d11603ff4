-- uses: history_videos
WITH groups AS (
    SELECT channel_id, music_track, count(*) AS n, avg(ln(views + 1)) AS mean, var_samp(ln(views + 1)) / n AS error
    FROM history_videos
    GROUP BY channel_id, music_track
    HAVING n >= 3
)
SELECT
    channel_id,
    music.music_track AS music_category,
    music.n AS n_with,
    silent.n AS n_without,
    exp(music.mean - silent.mean) AS lift,
    lift / exp(1.96 * sqrt(music.error + silent.error)) AS lift_low,
    lift * exp(1.96 * sqrt(music.error + silent.error)) AS lift_high
FROM groups AS music JOIN groups AS silent USING (channel_id)
WHERE music.music_track > 0 AND silent.music_track = 0
