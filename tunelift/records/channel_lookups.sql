-- The good channel responses, with unreadable counts as null.
SELECT
    run_id, channel_id, started_at,
    items[1].snippet.title AS channel_name,
    try_cast(regexp_extract(items[1].statistics.subscriberCount, '^\d{1,18}$') AS BIGINT) AS total_subscribers,
    try_cast(regexp_extract(items[1].statistics.viewCount, '^\d{1,18}$') AS BIGINT) AS total_views
FROM channel_responses
WHERE http_status = 200 AND len(items) > 0
