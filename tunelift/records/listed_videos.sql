-- Every item of a successful poll that has an id and a readable instant, with its place from 1.
WITH items AS (
    SELECT poll_id, run_id, channel_id, polled_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT DISTINCT * FROM search_responses WHERE http_status = 200)
)
SELECT
    * EXCLUDE (item),
    item.id.videoId AS video_id,
    item.snippet.title AS title,
    item.snippet.description AS description,
    try_cast(item.snippet.publishedAt AS TIMESTAMPTZ) AS published_at
FROM items
WHERE video_id <> '' AND published_at IS NOT NULL
    AND regexp_full_match(
        item.snippet.publishedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
    )
