-- uses: channel_lookups
WITH weeks AS (
    SELECT
        channel_id,
        date_trunc('week', timezone('UTC', started_at))::DATE AS week_start,
        count(*) OVER (PARTITION BY channel_id, week_start) AS n_lookups,
        channel_name, total_subscribers AS subscribers, total_views
    FROM channel_lookups
    QUALIFY row_number() OVER (PARTITION BY channel_id, week_start ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT
    *,
    (week_start - lag(week_start) OVER channel) // 7 AS weeks_since,
    subscribers - lag(subscribers) OVER channel AS subscriber_change,
    total_views - lag(total_views) OVER channel AS view_change
FROM weeks
WINDOW channel AS (PARTITION BY channel_id ORDER BY week_start)
