-- uses: uploads, readings
WITH sounds AS (
    SELECT nfc_normalize(name) AS nfc_title,
        [danceability, energy, loudness, speechiness, acousticness, instrumentalness, liveness, valence, tempo] AS sound
    FROM chart_entries
    QUALIFY line_no = min(line_no) OVER (PARTITION BY nfc_title)
), points AS (
    SELECT
        generate_subscripts(sound, 1) AS feature_no,
        unnest(sound) AS x,
        ln(view_count + 1) - ln(total_subscribers + 1) AS y
    FROM uploads JOIN readings USING (video_id) JOIN sounds USING (nfc_title)
    WHERE has_track AND is_latest
)
SELECT
    feature,
    count(x) AS n_videos,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_slope(y, x) END AS slope
FROM unnest([
    'danceability', 'energy', 'loudness', 'speechiness', 'acousticness',
    'instrumentalness', 'liveness', 'valence', 'tempo'
]) WITH ORDINALITY AS features (feature, feature_no)
LEFT JOIN (FROM points WHERE NOT isnan(x)) USING (feature_no)
GROUP BY feature
