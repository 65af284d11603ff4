-- The first ranked record of each song, country and day, with its name in NFC as the title.
-- uses: dated_chart_records
SELECT *, nfc_normalize(name) AS title
FROM dated_chart_records
WHERE spotify_id IS NOT NULL AND country IS NOT NULL AND daily_rank >= 1
QUALIFY line_no = min(line_no) OVER (PARTITION BY spotify_id, country, day)
