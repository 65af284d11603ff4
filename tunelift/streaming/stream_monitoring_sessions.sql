WITH polls AS (
    SELECT
        *,
        polled_at > lag(polled_at) OVER (PARTITION BY channel_id ORDER BY polled_at) + INTERVAL 300 SECONDS AS after_gap
    FROM (SELECT DISTINCT * FROM search_responses)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY channel_id ORDER BY polled_at) AS session_no FROM polls
)
SELECT
    channel_id,
    min(polled_at) AS session_start,
    max(polled_at) AS session_end,
    count(*) AS n_polls,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
    count(DISTINCT run_id) AS n_runs
FROM numbered
GROUP BY channel_id, session_no
