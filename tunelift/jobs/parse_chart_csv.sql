WITH cut AS (
    SELECT
        line_no,
        csv_line,
        regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,"](?:[^,"]|"[^,"]*")*|),', 1) AS parts
    FROM chart_updates
    WHERE csv_line <> '' AND split_part(csv_line, ',', 1) NOT IN ('spotify_id', '"spotify_id"')
), unquoted AS (
    SELECT *, [nullif(IF(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '') FOR part IN parts] AS texts FROM cut
), judged AS (
    SELECT
        line_no,
        len(parts) = 25 AND array_to_string(parts, ',') = csv_line AND list_bool_and([
            CASE
                WHEN text IS NULL THEN true
                WHEN place IN (4, 5, 6, 9, 11, 16, 18, 25)
                    THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
                WHEN place IN (14, 15, 17, 19, 20, 21, 22, 23, 24)
                    THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                WHEN place = 10 THEN lower(text) IN ('true', 'false')
                ELSE true
            END
            FOR text, place IN texts
        ]) AS is_accepted,
        texts
    FROM unquoted
)
SELECT
    line_no,
    is_accepted,
    record[1] AS spotify_id,
    record[2] AS name,
    record[3] AS artists,
    record[4]::INTEGER AS daily_rank,
    record[5]::INTEGER AS daily_movement,
    record[6]::INTEGER AS weekly_movement,
    record[7] AS country,
    record[8] AS snapshot_date,
    record[9]::INTEGER AS popularity,
    record[10]::BOOLEAN AS is_explicit,
    record[11]::INTEGER AS duration_ms,
    record[12] AS album_name,
    record[13] AS album_release_date,
    record[14]::FLOAT AS danceability,
    record[15]::FLOAT AS energy,
    record[16]::INTEGER AS key,
    record[17]::FLOAT AS loudness,
    record[18]::INTEGER AS mode,
    record[19]::FLOAT AS speechiness,
    record[20]::FLOAT AS acousticness,
    record[21]::FLOAT AS instrumentalness,
    record[22]::FLOAT AS liveness,
    record[23]::FLOAT AS valence,
    record[24]::FLOAT AS tempo,
    record[25]::INTEGER AS time_signature
FROM (SELECT *, CASE WHEN is_accepted THEN texts END AS record FROM judged)
