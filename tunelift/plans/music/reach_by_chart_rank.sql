-- uses: uploads, readings, classify_music_at_publish_time
WITH measured AS (
    SELECT
        CASE
            WHEN NOT has_track THEN 'no_music'
            WHEN best_rank IS NULL THEN 'uncharted'
            WHEN best_rank <= 3 THEN 'top_3'
            WHEN best_rank <= 10 THEN 'top_10'
            WHEN best_rank <= 25 THEN 'top_25'
            ELSE 'lower'
        END AS standing,
        uploads.channel_id,
        ln(view_count + 1) - ln(total_subscribers + 1) AS log_reach
    FROM uploads JOIN readings USING (video_id) JOIN classify_music_at_publish_time USING (video_id)
    WHERE is_latest AND read_at >= published_at + INTERVAL 168 HOURS
)
SELECT
    standing,
    count(*) AS n_videos,
    count(DISTINCT channel_id) AS n_channels,
    exp(avg(log_reach)) AS reach,
    exp(avg(log_reach) - 1.96 * sqrt(var_samp(log_reach) / count(*))) AS reach_low,
    exp(avg(log_reach) + 1.96 * sqrt(var_samp(log_reach) / count(*))) AS reach_high
FROM measured
GROUP BY standing
