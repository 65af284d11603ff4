-- uses: placings
WITH numbered AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY country ORDER BY day)
            - row_number() OVER (PARTITION BY spotify_id, country ORDER BY day) AS streak,
        max(day) OVER (PARTITION BY country) AS last_chart_day
    FROM placings
)
SELECT
    spotify_id, country,
    row_number() OVER (PARTITION BY spotify_id, country ORDER BY min(day)) AS streak_no,
    min(day) AS first_date,
    max(day) AS last_date,
    count(*) AS n_days,
    min(daily_rank) AS peak_rank,
    first(day ORDER BY daily_rank, day) AS peak_date,
    max(day) = max(last_chart_day) AS is_open
FROM numbered
GROUP BY spotify_id, country, streak
