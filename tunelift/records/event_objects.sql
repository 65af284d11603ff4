-- Every message, with its payload as JSON if that is one well-formed object.
-- DuckDB also accepts trailing commas, NaN and Infinity, so these are looked for outside strings.
SELECT
    *,
    CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN payload::JSON END AS event
FROM upload_events
