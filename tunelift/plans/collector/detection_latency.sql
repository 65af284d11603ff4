-- uses: new_sightings
SELECT
    channel_id,
    count(*) AS n_videos,
    count(*) FILTER (seconds <= 30) AS n_within_interval,
    quantile_cont(seconds, 0.5) AS median_seconds,
    quantile_cont(seconds, 0.95) AS p95_seconds,
    max(seconds) AS max_seconds
FROM (
    SELECT channel_id, min(epoch_us(polled_at) - epoch_us(published_at)) / 1e6 AS seconds
    FROM new_sightings
    GROUP BY channel_id, video_id
)
GROUP BY channel_id
