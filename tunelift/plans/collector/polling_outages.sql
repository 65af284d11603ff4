WITH polls AS (
    SELECT *, row_number() OVER run AS poll_no, lead(polled_at) OVER run AS next_polled_at
    FROM (SELECT DISTINCT * FROM search_responses)
    WINDOW run AS (PARTITION BY run_id ORDER BY polled_at, poll_id)
), failures AS (
    SELECT *, poll_no - row_number() OVER (PARTITION BY run_id ORDER BY poll_no) AS stretch
    FROM polls
    WHERE http_status IS DISTINCT FROM 200
)
SELECT
    first(poll_id ORDER BY poll_no) AS first_poll_id,
    run_id,
    first(channel_id ORDER BY poll_no) AS channel_id,
    min(polled_at) AS started_at,
    max(polled_at) AS last_failed_at,
    last(next_polled_at ORDER BY poll_no) AS recovered_at,
    count(*) AS n_failed,
    count(*) FILTER (http_status = 403) AS n_refused
FROM failures
GROUP BY run_id, stretch
HAVING count(*) >= 3
