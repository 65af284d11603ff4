-- uses: valid_events, prepare_chart_snapshot, dated_chart_records, dated_chart_updates
WITH versions AS (
    SELECT DISTINCT delivered_at AS version FROM chart_updates
), records AS (
    SELECT name, country, day, delivered_at FROM dated_chart_updates
    UNION ALL
    SELECT name, country, day, TIMESTAMPTZ '-infinity' FROM dated_chart_records
), titles AS (
    SELECT version, nfc_normalize(name) AS chart_title
    FROM records
    JOIN markets USING (country)
    JOIN versions ON delivered_at <= version AND timezone('UTC', version)::DATE - day IN (0, 1)
    UNION
    SELECT NULL, nfc_normalize(name) FROM prepare_chart_snapshot
), events AS (
    SELECT *, (SELECT max(version) FROM versions WHERE version <= received_at) AS chart_version FROM valid_events
)
SELECT
    event_no, video_id, chart_version,
    CASE WHEN NOT has_track THEN 0 WHEN chart_title IS NOT NULL THEN 2 ELSE 1 END AS music_category
FROM events LEFT JOIN titles ON chart_title = nfc_title AND version IS NOT DISTINCT FROM chart_version
