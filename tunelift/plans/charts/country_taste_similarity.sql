-- uses: placings
WITH entries AS (
    SELECT spotify_id, country, min(day) AS day, count(*) OVER (PARTITION BY country) AS n_songs
    FROM placings
    GROUP BY spotify_id, country
)
SELECT
    a.country AS country_a,
    b.country AS country_b,
    count(*) AS n_shared,
    n_shared / (max(a.n_songs + b.n_songs) - n_shared) AS jaccard,
    count(*) FILTER (a.day < b.day) AS n_a_first,
    count(*) FILTER (b.day < a.day) AS n_b_first
FROM entries AS a JOIN entries AS b ON a.spotify_id = b.spotify_id AND a.country < b.country
GROUP BY a.country, b.country
