-- uses: uploads
WITH terms AS (
    SELECT field, nfc_normalize(value) AS term, count(*) AS n_uploads
    FROM uploads UNPIVOT (value FOR field IN (channel_name, track_title, track_artist))
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY field ORDER BY n_uploads DESC, term) AS position FROM terms
), panels AS (
    FROM unnest(['channel_name', 'track_title', 'track_artist']) AS fields (field) LEFT JOIN ranked USING (field)
)
SELECT field, position, 'top' AS kind, term, n_uploads FROM ranked WHERE position <= 10
UNION ALL
SELECT field, 11, 'other', NULL, coalesce(sum(n_uploads) FILTER (position > 10), 0)::BIGINT FROM panels GROUP BY field
UNION ALL
SELECT field, 12, 'missing', NULL, (SELECT count(*) FROM uploads) - coalesce(sum(n_uploads), 0)::BIGINT
FROM panels
GROUP BY field
