-- uses: dated_chart_records
WITH records AS (
    SELECT *, CASE WHEN daily_rank >= 1 THEN daily_rank END AS rank FROM dated_chart_records WHERE country IS NOT NULL
), expected AS (
    SELECT country, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM records))::DATE AS day
    FROM (SELECT DISTINCT country FROM records)
)
SELECT
    country,
    day AS snapshot_date,
    count(line_no) AS n_rows,
    n_rows - count(spotify_id) AS n_without_id,
    n_rows - count(rank) AS n_without_rank,
    count(spotify_id) - count(DISTINCT spotify_id) AS n_repeats,
    coalesce(max(rank), 0) - count(DISTINCT rank) AS n_missing_ranks,
    n_rows > 0 AND n_without_id + n_without_rank + n_repeats + n_missing_ranks = 0 AS is_clean
FROM expected LEFT JOIN records USING (country, day)
GROUP BY country, day
