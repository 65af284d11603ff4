-- DuckDB also accepts trailing commas, NaN and Infinity as JSON, so these are looked for outside strings.
WITH answers AS (
    SELECT DISTINCT
        *,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN body::JSON END AS answer
    FROM recognition_responses
)
SELECT
    response_id, video_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 OR answer IS NULL THEN 'error'
        WHEN (answer ->> 'status') = 'success' AND len(json_keys(answer, '$.result')) > 0 THEN 'recognized'
        ELSE 'none'
    END AS outcome,
    CASE WHEN outcome = 'recognized' THEN answer ->> '$.result.title' END AS title,
    CASE WHEN outcome = 'recognized' THEN answer ->> '$.result.artist' END AS artist,
    CASE WHEN outcome = 'recognized' THEN answer ->> '$.result.album' END AS album,
    CASE WHEN outcome = 'recognized' THEN answer ->> '$.result.release_date' END AS release_date,
    answer ->> '$.error.error_code' AS error_code,
    response_id = max(response_id) OVER (PARTITION BY video_id) AS is_latest
FROM answers
