-- The sightings of videos published after their run started.
-- uses: sightings, channel_lookups
SELECT sightings.* FROM sightings JOIN channel_lookups USING (run_id) WHERE published_at > started_at
