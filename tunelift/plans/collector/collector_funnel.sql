-- uses: sightings, new_sightings, video_durations, collect_new_shorts
WITH seen AS (
    SELECT
        video_id,
        timezone('UTC', min(polled_at))::DATE AS day,
        video_id IN (SELECT video_id FROM new_sightings) AS is_new
    FROM sightings
    GROUP BY video_id
)
SELECT
    day,
    count(*) AS n_seen,
    count(*) FILTER (is_new) AS n_new,
    count(duration_seconds) FILTER (is_new) AS n_measured,
    count(music_status) AS n_short,
    count(*) FILTER (music_status = 'error') AS n_to_retry,
    count(*) FILTER (music_status = 'recognized') AS n_recognized,
    count(*) FILTER (music_status = 'none') AS n_no_music
FROM seen LEFT JOIN video_durations USING (video_id) LEFT JOIN collect_new_shorts USING (video_id)
GROUP BY day
