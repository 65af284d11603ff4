-- uses: uploads, market_placings
WITH weeks AS (
    SELECT
        date_trunc('week', published_on)::DATE AS week_start,
        nfc_title AS track_title,
        nfc_artist AS track_artist,
        count(*) AS n_uploads,
        count(DISTINCT channel_id) AS n_channels
    FROM uploads
    WHERE has_track
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT
        weeks.*,
        weeks.n_channels - coalesce(earlier.n_channels, 0) AS channel_gain,
        (SELECT min(day) FROM market_placings WHERE title = weeks.track_title) AS entry_date
    FROM weeks
    LEFT JOIN weeks AS earlier
        ON earlier.week_start = weeks.week_start - 7
        AND earlier.track_title = weeks.track_title
        AND earlier.track_artist = weeks.track_artist
)
SELECT
    week_start,
    row_number() OVER (
        PARTITION BY week_start ORDER BY channel_gain DESC, n_uploads DESC, track_title, track_artist
    )::INT AS position,
    track_title, track_artist, n_uploads, n_channels, channel_gain, entry_date
FROM compared
WHERE channel_gain > 0 AND (entry_date IS NULL OR entry_date >= week_start + 7)
QUALIFY position <= 10
