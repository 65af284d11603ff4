-- uses: sightings, new_sightings, video_durations
SELECT DISTINCT video_id, 'awaiting_length' AS state
FROM new_sightings LEFT JOIN video_durations USING (video_id)
WHERE duration_seconds IS NULL
UNION
SELECT video_id, 'awaiting_lookup'
FROM sightings
WHERE video_id NOT IN (SELECT video_id FROM new_sightings) AND run_id NOT IN (SELECT run_id FROM channel_responses)
