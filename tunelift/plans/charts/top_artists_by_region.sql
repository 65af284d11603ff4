-- uses: market_placings
WITH weekly AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start, count(*) OVER (PARTITION BY region_name, week_start) AS n_all
    FROM market_placings
), credits AS (
    SELECT DISTINCT line_no, spotify_id, region_name, week_start, n_all,
        nfc_normalize(trim(unnest(string_split(artists, ', ')), ' ')) AS artist
    FROM weekly
)
SELECT
    region_name, week_start,
    row_number() OVER (PARTITION BY region_name, week_start ORDER BY count(*) DESC, artist) AS position,
    artist,
    count(*) AS n_placings,
    count(DISTINCT spotify_id) AS n_songs,
    count(*) / max(n_all) AS share
FROM credits
WHERE artist <> ''
GROUP BY region_name, week_start, artist
QUALIFY position <= 10
