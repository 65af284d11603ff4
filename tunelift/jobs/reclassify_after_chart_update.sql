-- uses: classified_uploads, dated_chart_updates
WITH new_snapshot AS (
    SELECT name FROM dated_chart_updates
    WHERE country IN (SELECT country FROM markets) AND day >= (SELECT max(day) - 1 FROM dated_chart_updates)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY spotify_id)
), judged AS (
    SELECT
        video_id, nfc_title AS track_title, music_category AS old_category,
        IF(nfc_title IN (SELECT nfc_normalize(name) FROM new_snapshot), 2, 1) AS new_category
    FROM classified_uploads
    WHERE has_track
)
SELECT * FROM judged WHERE old_category <> new_category
