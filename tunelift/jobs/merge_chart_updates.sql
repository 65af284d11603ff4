-- uses: placings, dated_chart_updates
WITH changes AS (
    SELECT * FROM dated_chart_updates
    WHERE spotify_id IS NOT NULL AND country IS NOT NULL AND daily_rank >= 1
    QUALIFY row_number() OVER (PARTITION BY spotify_id, country, day ORDER BY delivered_at DESC, line_no DESC) = 1
)
SELECT spotify_id, country, day AS snapshot_date, name, daily_rank, popularity, 'kept' AS action
FROM placings ANTI JOIN changes USING (spotify_id, country, day)
UNION ALL
SELECT spotify_id, country, day, changes.name, changes.daily_rank, changes.popularity,
    IF(placings.line_no IS NULL, 'inserted', 'updated')
FROM changes LEFT JOIN placings USING (spotify_id, country, day)
