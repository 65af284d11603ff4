WITH requests AS (
    SELECT channel_id, polled_at AS sent_at, http_status, 100 AS cost FROM (SELECT DISTINCT * FROM search_responses)
    UNION ALL
    SELECT channel_id, started_at, http_status, 1 FROM channel_responses
), spending AS (
    SELECT
        *,
        timezone('UTC', sent_at)::DATE AS day,
        sum(cost) OVER (PARTITION BY channel_id, day ORDER BY sent_at) AS spent
    FROM requests
)
SELECT
    channel_id, day,
    count(*) FILTER (cost = 100) AS n_polls,
    count(*) FILTER (cost = 1) AS n_lookups,
    sum(cost)::BIGINT AS units,
    min(sent_at) FILTER (spent > 10000) AS exceeded_at,
    count(*) FILTER (http_status = 403) AS n_refused
FROM spending
GROUP BY channel_id, day
