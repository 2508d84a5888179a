from __future__ import annotations

import random

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from framevec import session
from framevec.llm import queries
from framevec.llm.lexical_search import group_identical_bags, rank_documents
from framevec.llm.terms import in_latin_word, in_search_term, tokenize_terms
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.plans import count_shuffled_rows


def make_items_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZz09 _@[`{\x7f\x80¿ÀÿĀ😀", max_size=6), max_size=5))
def test_tokenizer_matches_regex_reference_and_respects_text_boundaries(texts):
    for predicate, reference_tokenizer in (in_search_term, plain.search_terms), (
        in_latin_word,
        plain.letter_runs,
    ):
        terms, counts = tokenize_terms(
            pa.array(["skipped", *texts], pa.string())[1:], predicate
        )
        assert terms.to_pylist() == [
            term for text in texts for term in reference_tokenizer(text)
        ]
        assert counts.tolist() == [len(reference_tokenizer(text)) for text in texts]


def test_edge_case_ranking_matches_reference_across_pages(spark):
    rng = random.Random(1)
    rows = make_edge_case_rows()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 1500),
        *(generate_text(rng, 12) for _ in range(8)),
        "unheard",
    ]
    items = [*enumerate(texts), (3, "one"), (3, "la"), (None, "two two one")]
    ranked_df = rank_documents(
        make_documents_df(spark, rows), make_items_df(spark, items), 7, page_bytes=6000
    )
    assert to_multiset(ranked_df) == to_multiset(plain.rank_documents(rows, items, 7))


def test_ties_across_groups_are_broken_by_doc_id(spark):
    rows = [(doc_id, f"{'abc'[doc_id % 3]} own{doc_id}") for doc_id in range(90)]
    ranked_df = rank_documents(
        make_documents_df(spark, rows[::-1]), make_items_df(spark, [(1, "b c")]), 5
    )
    assert [row.doc_id for row in ranked_df.orderBy("rank").collect()] == [
        1,
        2,
        4,
        5,
        7,
    ]


def test_ranking_with_skewed_terms_matches_reference_across_batches(spark):
    rng = random.Random(2)
    terms = [f"t{i}" for i in range(300)]
    weights = [1 / rank for rank in range(1, len(terms) + 1)]
    texts = [
        " ".join(rng.choices(terms, weights, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    rows = list(enumerate(texts))[::-1]
    items = list(enumerate(texts[:40]))
    with session.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        ranked_df = rank_documents(
            make_documents_df(spark, rows), make_items_df(spark, items), 6
        )
    assert to_multiset(ranked_df) == to_multiset(plain.rank_documents(rows, items, 6))


def test_groups_identical_bags_with_bounded_shuffle(spark):
    bags_df = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "binary(string(id % 2)) AS bag",
        "if(id = 29999, 101L, 100L) AS m",
    )
    groups_df = group_identical_bags(bags_df, 2)
    assert sorted(row.ids for row in groups_df.collect()) == [[0, 2], [1, 3], [29_999]]
    assert count_shuffled_rows(groups_df) == 4 * 2 * 2 + 1


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [(1, "one")])
    items_df = make_items_df(spark, [(1, "one")])
    assert rank_documents(docs_df.limit(0), items_df).collect() == []
    assert rank_documents(docs_df, items_df.limit(0)).collect() == []


def test_benchmark_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(queries.get_expected_sql("rank_for_benchmark")).fetchall()
    assert expected and to_multiset(
        queries.rank_for_benchmark(spark, sample_dir)
    ) == to_multiset(expected)
