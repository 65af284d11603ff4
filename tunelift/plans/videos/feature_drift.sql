-- uses: checked_history, classified_uploads
WITH sides AS (
    SELECT false AS is_live, total_subscribers, utc, music_track FROM checked_history WHERE problem IS NULL
    UNION ALL
    SELECT true, total_subscribers, timezone('UTC', published_at), music_category FROM classified_uploads
), features AS (
    SELECT is_live, length(total_subscribers::VARCHAR) AS total_subscribers,
        year(utc) AS year, month(utc) AS month, dayofweek(utc) + 1 AS day_of_week, music_track
    FROM sides
), counts AS (
    SELECT feature, bucket, count(*) FILTER (NOT is_live) AS n_training, count(*) FILTER (is_live) AS n_live
    FROM features UNPIVOT (bucket FOR feature IN (total_subscribers, year, month, day_of_week, music_track))
    GROUP BY feature, bucket
), shares AS (
    SELECT
        *,
        (n_training + 0.5) / (sum(n_training) OVER buckets + 0.5 * count(*) OVER buckets) AS training_share,
        (n_live + 0.5) / (sum(n_live) OVER buckets + 0.5 * count(*) OVER buckets) AS live_share
    FROM counts
    WINDOW buckets AS (PARTITION BY feature)
)
SELECT *, sum((live_share - training_share) * ln(live_share / training_share)) OVER (PARTITION BY feature) AS psi
FROM shares
