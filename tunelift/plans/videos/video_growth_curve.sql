-- uses: uploads, readings
WITH points AS (
    SELECT video_id, has_track, 0 AS age, 0 AS view_count FROM uploads
    UNION ALL
    SELECT video_id, has_track, (epoch_us(read_at) - epoch_us(published_at)) / 3600e6, view_count
    FROM uploads JOIN readings USING (video_id)
    WHERE read_at > published_at
), segments AS (
    SELECT *, lag(age) OVER video AS start_age, lag(view_count) OVER video AS start_views
    FROM points
    WINDOW video AS (PARTITION BY video_id ORDER BY age)
)
SELECT
    video_id, age_hours,
    start_views + (view_count - start_views) * (age_hours - start_age) / (age - start_age) AS views,
    age = age_hours AS is_measured,
    has_track
FROM (SELECT *, unnest([6, 24, 72, 168]) AS age_hours FROM segments)
WHERE start_age < age_hours AND age_hours <= age
