-- uses: sightings
SELECT channel_id, video_id, title, published_at, poll_id, max(polled_at) OVER (PARTITION BY channel_id) AS last_seen_at
FROM sightings
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY published_at DESC, poll_id DESC) = 1
