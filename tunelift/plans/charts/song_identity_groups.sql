WITH RECURSIVE songs AS (
    SELECT spotify_id, nfc_normalize(name) AS title, nfc_normalize(artists) AS credit, duration_ms
    FROM chart_entries
    WHERE spotify_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY spotify_id)
), links (one, other) AS (
    SELECT a.spotify_id, b.spotify_id FROM songs AS a JOIN songs AS b USING (title, credit)
    UNION SELECT a.spotify_id, b.spotify_id FROM songs AS a JOIN songs AS b USING (title, duration_ms)
    UNION SELECT a.spotify_id, b.spotify_id FROM songs AS a JOIN songs AS b USING (credit, duration_ms)
), reachable (spotify_id, reached) AS (
    SELECT spotify_id, spotify_id FROM songs
    UNION
    SELECT spotify_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    spotify_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    count(DISTINCT title) OVER (PARTITION BY group_id) AS group_titles
FROM songs JOIN (SELECT spotify_id, min(reached) AS group_id FROM reachable GROUP BY spotify_id) USING (spotify_id)
