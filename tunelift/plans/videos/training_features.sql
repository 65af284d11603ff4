-- uses: checked_history
SELECT
    line_no, video_id, problem, total_subscribers, year, month, day_of_week, music_track,
    ln(views + 1) AS log_video_nviews,
    ln(likes + 1) AS log_video_nlikes,
    ln(comments + 1) AS log_video_ncomments
FROM checked_history
WHERE problem IS NULL
UNION ALL BY NAME
SELECT line_no, video_id, problem FROM checked_history WHERE problem IS NOT NULL
