WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words QUALIFY place = 1 OR place + 3 <= n_words
), sizes AS (
    SELECT row_no, count(*) AS n_shingles FROM shingles GROUP BY row_no
), shared AS (
    SELECT a.row_no, b.row_no AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.row_no <> b.row_no GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.row_no, other
    FROM shared JOIN sizes a USING (row_no) JOIN sizes b ON b.row_no = other
    WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.row_no = texts.row_no) AS component_id
FROM texts LEFT JOIN sizes USING (row_no)
