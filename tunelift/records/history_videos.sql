-- Each video's last usable row with known views.
-- uses: checked_history
SELECT * FROM checked_history
WHERE problem IS NULL AND video_id IS NOT NULL AND views IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY video_id)
