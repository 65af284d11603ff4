-- The accepted delivered lines with a valid date, as the day.
-- uses: parse_chart_csv
SELECT *, try_cast(snapshot_date AS DATE) AS day
FROM parse_chart_csv JOIN chart_updates USING (line_no)
WHERE regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d') AND day IS NOT NULL
