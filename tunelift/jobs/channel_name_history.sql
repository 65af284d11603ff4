-- uses: channel_lookups
WITH names AS (
    SELECT
        channel_id, started_at,
        nfc_normalize(channel_name) AS name,
        row_number() OVER (PARTITION BY channel_id ORDER BY started_at, run_id) AS lookup_no,
        lookup_no - row_number() OVER (PARTITION BY channel_id, name ORDER BY started_at, run_id) AS stretch
    FROM channel_lookups
    WHERE channel_name IS NOT NULL
)
SELECT
    channel_id,
    row_number() OVER channel AS version_no,
    name AS channel_name,
    min(started_at) AS valid_from,
    lead(min(started_at)) OVER channel AS valid_to,
    count(*) AS n_lookups
FROM names
GROUP BY channel_id, name, stretch
WINDOW channel AS (PARTITION BY channel_id ORDER BY min(lookup_no))
