WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS row_no, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, row_number() OVER (), doc_id, text FROM documents
), terms AS (
    SELECT is_item, row_no, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counted AS MATERIALIZED (
    SELECT is_item, row_no, id, term, count(*) AS tf FROM terms GROUP BY ALL
), held AS (
    SELECT row_no, id, term, tf,
           sum(tf) OVER (PARTITION BY row_no) AS n,
           count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT row_no) OVER () AS n_docs,
           sum(tf) OVER () AS n_terms
    FROM counted WHERE NOT is_item
), gains AS (
    SELECT row_no, id, term,
           floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
           * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * n_docs) // n_terms))) AS gain
    FROM held
), scores AS (
    SELECT item.row_no AS item_no, item.id AS item_id, gains.row_no, gains.id AS doc_id,
           sum(item.tf * gain)::BIGINT AS score
    FROM counted item JOIN gains USING (term) WHERE item.is_item GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
