-- uses: sightings, recognition_outcomes
WITH requests (source, request_id, http_status, n_items, is_readable) AS (
    SELECT 'search_responses', poll_id, http_status, len(items), poll_id IN (SELECT poll_id FROM sightings)
    FROM search_responses
    UNION
    SELECT 'channel_responses', run_id, http_status, len(items), true FROM channel_responses
    UNION
    SELECT 'video_responses', response_id, http_status, len(items), regexp_full_match(
        nullif(nullif(items[1].contentDetails.duration, 'P'), 'PT'), 'P(\d{1,9}D)?(T(\d{1,9}H)?(\d{1,9}M)?(\d{1,9}S)?)?'
    )
    FROM video_responses
    UNION
    SELECT 'recognition_responses', response_id, http_status, 1, outcome <> 'error'
    FROM recognition_responses JOIN recognition_outcomes USING (response_id)
)
SELECT
    source, request_id, http_status,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN coalesce(n_items, 0) = 0 THEN 'empty'
        WHEN is_readable IS NOT TRUE THEN 'unreadable'
    END AS reason
FROM requests
WHERE reason IS NOT NULL
