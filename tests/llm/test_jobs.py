"""Tests for the built-in jobs and the pipeline, using the sample corpus plus edge-case rows."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from framevec.llm import queries, recipe
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    to_multiset,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

TABLES = "documents", "labels", "pages"
# Fake credentials for testing.
LEAKED_SECRETS = f" password=hunter22 token: '{'9c' * 16}'", f" AKIA{'Q7' * 8}"


@pytest.fixture(scope="module")
def leaky(sample_dir, tmp_path_factory):
    """Write a copy of the sample corpus with secrets appended to some documents."""
    data_dir = tmp_path_factory.mktemp("leaky")
    tables = {name: pq.read_table(sample_dir / f"{name}.parquet") for name in TABLES}
    docs = tables["documents"].to_pylist()
    for doc, secret in zip(docs, LEAKED_SECRETS * 10):
        doc.update(text=doc["text"] + secret, n_chars=doc["n_chars"] + len(secret))
    tables["documents"] = pa.Table.from_pylist(docs, tables["documents"].schema)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def folder(leaky, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in make_edge_case_rows()
        ]
    }
    for name in TABLES:
        sample = pq.read_table(leaky / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(extra_rows.get(name, [{}]), sample.schema)
        table = pa.concat_tables([sample, sample[:3], edge_cases])
        for column in ("_metadata", *CONFLICTING_COLUMN_NAMES):
            table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def rows(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_reference_sql(name: str, folder: str) -> Counter:
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    return to_multiset(connection.sql(queries.get_expected_sql(name)).fetchall())


def test_tokenize_documents(spark, folder, rows):
    encode = plain.make_tiktoken_encoder(recipe.vocabulary())
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(encode(text or ""), "<u4")
        expected.append(
            (
                doc_id,
                len(token_ids),
                plain.sha256(token_ids.tobytes()),
                plain.sha256(text or ""),
            )
        )
    assert to_multiset(queries.tokenize_documents(spark, folder)) == to_multiset(
        expected
    )


def test_link_near_duplicates(spark, folder, rows):
    actual = to_multiset(queries.link_near_duplicates(spark, folder))
    expected = to_multiset(row[:3] for row in plain.jaccard_join(rows, 4, 85))
    assert actual == expected == run_reference_sql("link_near_duplicates", folder)


def test_deduplicate_passages(spark, folder, rows):
    expected = [
        (*row[:3], plain.sha256(row[3]))
        for row in plain.remove_repeated_spans(rows, 20)
    ]
    actual = to_multiset(queries.cut_repeated_passages(spark, folder))
    assert (
        actual
        == to_multiset(expected)
        == run_reference_sql("cut_repeated_passages", folder)
    )


def test_report_licenses(spark, folder, rows):
    report = queries.report_licenses(spark, folder).collect()
    assert to_multiset(row[:6] for row in report) == to_multiset(
        (i, *plain.detect_licenses_baseline(t)) for i, t in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(bool(row.labels) == (0 < row.score <= 1) for row in report)
    assert any(row.n_base for row in report)


def test_mix_sources(spark, folder, rows):
    mix = queries.mix_sources(spark, folder).collect()
    assert to_multiset(row[:2] for row in mix) == to_multiset(
        (i, len(plain.words(t))) for i, t in rows
    )
    targets = plain.compute_mix_targets({row.source: row.source_size for row in mix})
    assert {row.source: row.target for row in mix} == pytest.approx(targets)


def test_report_secrets(spark, folder, rows):
    expected = []
    for doc_id, text in rows:
        findings = plain.detect_secrets_baseline(text)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind in ("assign", "access", "hex")
        ]
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        expected.append((doc_id, *counts, plain.sha256(spans), spans, 0))
    assert any(row[5] for row in expected)
    assert to_multiset(queries.report_secrets(spark, folder)) == to_multiset(expected)


@pytest.mark.parametrize("has_labels", [False, True])
def test_classify_page_urls(spark, folder, tmp_path, has_labels):
    urls = pq.read_table(f"{folder}/pages.parquet")["url"].to_pylist()
    # Add a synthetic site with one section that should be blocked.
    urls += [
        f"http://mixed.test/{name}/{n}" for name in ("poker", "wiki") for n in range(40)
    ]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    tokenized_urls = (
        (url, re.findall("[a-z]+", url.lower())) for url in urls if url is not None
    )
    labelled = [
        (url, bool(set(tokens) & set(recipe.BAD_URL_WORDS)))
        for url, tokens in tokenized_urls
    ]
    if has_labels:
        labelled = [(url, "/wiki/" in url) for url, _ in labelled[::2]]
        table = pa.table(list(zip(*labelled)), ["url", "is_bad"])
        pq.write_table(table, tmp_path / "page_labels.parquet")
    expected = plain.classify_urls(urls, labelled, recipe.URL_RULES)
    classified_df = queries.classify_page_urls(spark, str(tmp_path))
    assert_rows_equal(
        classified_df, [(page_id, *expected[url]) for page_id, url in enumerate(urls)]
    )
    blocked_section = "wiki" if has_labels else "poker"
    assert expected[f"http://mixed.test/{blocked_section}/1"][2:4] == (None, "block")


def test_shard_documents(spark, folder, rows):
    sharded_df = queries.shard_documents(spark, folder).select("doc_id", "text_sha256")
    assert to_multiset(sharded_df) == to_multiset(
        (i, None if t is None else plain.sha256(t)) for i, t in rows
    )


def test_classify_quality(spark, folder, rows):
    results = queries.classify_quality(spark, folder).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        (i, *plain.quality_counts(t)) for i, t in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_pipeline_outputs_clean_deduplicated_tokenized_documents(spark, leaky):
    results = corpus_pipeline.run(spark, str(leaky)).collect()
    texts = {row.doc_id: row.text for row in results}
    encode = plain.make_tiktoken_encoder(recipe.vocabulary())
    assert (
        len(texts) > 100 and max(Counter(row.doc_id for row in results).values()) == 2
    )
    assert sorted(row.step for row in results) == list(range(len(results)))
    assert not any(plain.find_connected_components(list(texts.values()), 5, 80)[2])
    assert any("[SECRET]" in text for text in texts.values())
    for row in results:
        n_words, _, n_symbols, _, _, base_failed = plain.quality_counts(row.text)
        assert (
            not base_failed
            and n_symbols < n_words / 5
            and not plain.detect_secrets_baseline(row.text)
        )
        assert row.round_trips and row.token_ids == encode(row.text)
        assert row.n_chars == len(row.text)
    docs_df = spark.read.parquet(f"{leaky}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage(spark, docs_df, str(leaky)).repartition(3).checkpoint()
    assert to_multiset(docs_df.select("step", "doc_id")) == to_multiset(
        (row.step, row.doc_id) for row in results
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, rows, name, stage
):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    result_df = stage(spark, docs_df, folder)
    added_columns = {
        "mix_sources": ["step"],
        "byte_bpe": ["step", "token_ids", "n_tokens", "round_trips"],
    }
    assert result_df.columns == [
        *corpus_pipeline.DOCUMENT_COLUMNS,
        *added_columns.get(name, ()),
    ]
    keeps_blank_docs = name not in ("quality_rules", "mix_sources")
    blank_docs = {row[:2] for row in result_df.collect() if not plain.words(row.text)}
    assert blank_docs == {
        row for row in rows if keeps_blank_docs and not plain.words(row[1])
    }
    assert stage(spark, docs_df.limit(0), folder).collect() == []
