-- uses: market_placings
WITH daily AS (
    SELECT day, spotify_id, first(title ORDER BY line_no) AS name, count(*) AS n_countries, min(daily_rank) AS best_rank
    FROM market_placings
    GROUP BY day, spotify_id
)
SELECT
    today.day AS snapshot_date,
    row_number() OVER (
        PARTITION BY today.day ORDER BY today.n_countries DESC, today.best_rank, today.spotify_id
    ) AS position,
    today.spotify_id, today.name, today.n_countries, today.best_rank,
    today.n_countries - coalesce(yesterday.n_countries, 0) AS country_change,
    yesterday.best_rank - today.best_rank AS rank_change
FROM daily AS today
LEFT JOIN daily AS yesterday ON yesterday.spotify_id = today.spotify_id AND yesterday.day = today.day - 1
QUALIFY position <= 20
