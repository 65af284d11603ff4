-- Stupid backoff over trigrams, with a row per word. Counts leave out the document that is being scored.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT *, lag(word, 1) OVER running AS back1, lag(word, 2) OVER running AS back2
    FROM words WINDOW running AS (PARTITION BY doc_id ORDER BY place)
), counts AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(*) OVER (PARTITION BY word, back1) - count(*) OVER (PARTITION BY word, back1, doc_id) AS c2,
        count(*) OVER (PARTITION BY word, back1, back2) - count(*) OVER (PARTITION BY word, back1, back2, doc_id) AS c3
    FROM ngrams
), scores AS (
    SELECT doc_id, CASE
        WHEN place >= 3 AND c3 > 0 THEN c3 / lag(c2) OVER running
        WHEN place >= 2 AND c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER running
        WHEN c1 > 0 THEN pow(0.4, least(place, 3) - 1) * c1 / c0
        ELSE pow(0.4, least(place, 3)) / (c0 + 1)
    END AS score
    FROM counts WINDOW running AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
