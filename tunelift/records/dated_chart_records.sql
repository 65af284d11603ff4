-- The chart records with a valid date, as the day.
SELECT *, try_cast(snapshot_date AS DATE) AS day
FROM chart_entries
WHERE regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d') AND day IS NOT NULL
