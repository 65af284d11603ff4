-- Each video's last valid event.
-- uses: valid_events
SELECT * FROM valid_events
QUALIFY event_no = max(event_no) OVER (PARTITION BY video_id)
