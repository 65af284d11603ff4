-- uses: dated_chart_records
SELECT * EXCLUDE (day)
FROM dated_chart_records
WHERE country IN (SELECT country FROM markets) AND day >= (SELECT max(day) - 1 FROM dated_chart_records)
QUALIFY line_no = min(line_no) OVER (PARTITION BY spotify_id)
