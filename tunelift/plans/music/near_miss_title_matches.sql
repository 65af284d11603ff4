-- DuckDB counts edits in bytes, so each pair's characters are first mapped to one-byte characters.
-- uses: classified_uploads, prepare_chart_snapshot
WITH candidates AS (
    SELECT
        nfc_title AS track_title,
        trim(regexp_replace(lower(nfc_title), ' +', ' ', 'g'), ' ') AS a,
        count(*) AS n_uploads
    FROM classified_uploads
    WHERE music_category = 1
    GROUP BY ALL
), titles AS (
    SELECT DISTINCT
        nfc_normalize(name) AS chart_title,
        trim(regexp_replace(lower(chart_title), ' +', ' ', 'g'), ' ') AS b
    FROM prepare_chart_snapshot
), compared AS (
    SELECT
        *,
        array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS one_byte,
        levenshtein(translate(a, alphabet, one_byte), translate(b, alphabet, one_byte)) AS distance
    FROM candidates JOIN titles ON length(a) BETWEEN length(b) - 2 AND length(b) + 2
)
SELECT track_title, chart_title, distance, n_uploads
FROM compared
WHERE distance = 0 OR (distance <= 2 AND least(length(a), length(b)) >= 8)
QUALIFY row_number() OVER (PARTITION BY track_title ORDER BY distance, chart_title) = 1
