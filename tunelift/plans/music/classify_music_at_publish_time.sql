-- uses: uploads, market_placings
SELECT
    video_id, published_on,
    CASE WHEN NOT has_track THEN 0 WHEN count(country) > 0 THEN 2 ELSE 1 END AS music_category,
    count(DISTINCT country) AS n_countries,
    min(daily_rank) AS best_rank
FROM uploads
LEFT JOIN market_placings ON market_placings.title = nfc_title AND has_track AND published_on - day IN (0, 1)
GROUP BY video_id, published_on, has_track
