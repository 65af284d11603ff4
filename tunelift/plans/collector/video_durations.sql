WITH videos AS (
    SELECT
        video_id,
        count(DISTINCT response_id) AS n_responses,
        last(items[1].contentDetails.duration ORDER BY response_id)
            FILTER (http_status = 200 AND len(items) > 0) AS duration
    FROM video_responses
    GROUP BY video_id
)
SELECT
    *,
    CASE WHEN regexp_full_match(duration, 'P(\d{1,9}D)?(T(\d{1,9}H)?(\d{1,9}M)?(\d{1,9}S)?)?') THEN
        list_sum([
            part[:-2]::BIGINT * MAP {'D': 86400, 'H': 3600, 'M': 60, 'S': 1}[part[-1]]
            FOR part IN regexp_extract_all(duration, '\d+.')
        ])::BIGINT
    END AS duration_seconds,
    coalesce(duration_seconds <= 60, false) AS is_short
FROM videos
