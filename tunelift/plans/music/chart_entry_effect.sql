-- uses: uploads, market_placings
WITH entries AS (
    SELECT title, min(day) AS entry_date
    FROM market_placings
    WHERE title IS NOT NULL
    GROUP BY title
    HAVING entry_date BETWEEN (SELECT min(day) + 7 FROM market_placings) AND (SELECT max(day) - 6 FROM market_placings)
)
SELECT
    entries.title, entry_date,
    count(*) FILTER (published_on BETWEEN entry_date - 7 AND entry_date - 1) AS uses_before,
    count(*) FILTER (published_on BETWEEN entry_date AND entry_date + 6) AS uses_after,
    entry_date - min(published_on) AS lead_days
FROM entries LEFT JOIN uploads ON nfc_title = entries.title AND has_track
GROUP BY entries.title, entry_date
