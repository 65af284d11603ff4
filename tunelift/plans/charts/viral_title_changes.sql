-- uses: market_placings
WITH viral AS (
    SELECT DISTINCT title, unnest([day, day + 1]) AS day FROM market_placings WHERE title IS NOT NULL
), viral_the_day_before AS (
    SELECT title, day + 1 AS day FROM viral
), changes AS (
    SELECT *, 'entered' AS change FROM (FROM viral EXCEPT FROM viral_the_day_before)
    UNION ALL
    SELECT *, 'left' FROM (FROM viral_the_day_before EXCEPT FROM viral)
)
SELECT * FROM changes WHERE day <= (SELECT max(day) FROM market_placings WHERE title IS NOT NULL)
