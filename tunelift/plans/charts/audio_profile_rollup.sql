-- uses: market_placings
SELECT
    3 - grouping(period) - grouping(region) - grouping(place) AS level,
    coalesce(period, 'all') AS month,
    coalesce(region, 'all') AS region_name,
    coalesce(place, 'all') AS country,
    count(*) AS n_placings,
    count(DISTINCT spotify_id) AS n_songs,
    avg(danceability) FILTER (NOT isnan(danceability)) AS avg_danceability,
    avg(energy) FILTER (NOT isnan(energy)) AS avg_energy,
    avg(valence) FILTER (NOT isnan(valence)) AS avg_valence,
    avg(tempo) FILTER (NOT isnan(tempo)) AS avg_tempo,
    avg(is_explicit::INTEGER) AS explicit_share
FROM (SELECT *, strftime(day, '%Y-%m') AS period, region_name AS region, country AS place FROM market_placings)
GROUP BY ROLLUP (period, region, place)
HAVING count(*) > 0
