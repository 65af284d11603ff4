-- The uploads with their music category under the current snapshot.
-- uses: uploads, prepare_chart_snapshot
SELECT
    *,
    CASE
        WHEN NOT has_track THEN 0
        WHEN nfc_title IN (SELECT nfc_normalize(name) FROM prepare_chart_snapshot) THEN 2
        ELSE 1
    END AS music_category
FROM uploads
