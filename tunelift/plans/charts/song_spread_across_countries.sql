-- uses: placings
WITH entries AS (
    SELECT spotify_id, country, min(day) AS first_date, arg_min(daily_rank, day) AS entry_rank
    FROM placings
    GROUP BY ALL
)
SELECT
    spotify_id, country, region_name, first_date, entry_rank,
    first_date - min(first_date) OVER song AS lag_days,
    dense_rank() OVER song AS wave,
    count(*) OVER song AS countries_reached
FROM entries LEFT JOIN markets USING (country)
WINDOW song AS (PARTITION BY spotify_id ORDER BY first_date)
