WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), repeats AS (
    SELECT row_no, place, word, place + 19 <= n_words AND greatest(
        rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST),
        rank() OVER (PARTITION BY passage, row_no ORDER BY place)) > 1 AS starts_repeat
    FROM passages
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY row_no ORDER BY place ROWS 19 PRECEDING) AS is_removed
    FROM repeats
), cut AS (
    SELECT row_no, count(*) FILTER (is_removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM judged GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN cut USING (row_no)
