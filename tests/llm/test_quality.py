"""Low-quality documents in these tests are generated by corrupting clean synthetic text."""

from __future__ import annotations

import random

import numpy as np

from framevec.llm.isolation_forest import IsolationForest
from framevec.llm.quality import QualityModel
from tests.llm import plain
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CORRUPTIONS = (
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", "\n"),
    lambda text: text.translate(str.maketrans("aeioubdkmt", "0123456789")),
)


def test_uses_only_count_heuristics_without_labels(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[:49],
        unique_words + ["la"] * 50,
        unique_words + ["la"] * 51,
    ]
    rows = make_edge_case_rows() + [(0, " ".join(words)) for words in boundary_cases]
    docs_df = make_documents_df(spark, rows)
    scored_df = QualityModel.fit(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    ).judge(docs_df)
    rows_with_counts = [(*row, *plain.quality_counts(row[1])) for row in rows]
    expected = [(*row, not row[-1]) for row in rows_with_counts]
    assert to_multiset(
        scored_df.select("doc_id", "text", *COUNT_COLUMNS, "kept")
    ) == to_multiset(expected)


def test_forest_detects_corrupted_unlabelled_documents(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randrange(60, 400)) for _ in range(1199)] + [
        generate_text(rng, 50_000)
    ]
    is_corrupted = [n % 5 == 0 for n in range(len(texts))]
    rows = [
        (n, rng.choice(CORRUPTIONS)(text) if is_corrupted[n] else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(is_corrupted[n] == (rng.random() < 0.02))) for n in range(600)]
    labels += [(None, 0), (700, None), (0, 1), (5000, 0)]
    docs_df = make_documents_df(spark, rows)
    model = QualityModel.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_rows=400
    )
    kept_by_id = dict(
        model.judge(docs_df).where("doc_id >= 600").select("doc_id", "kept").collect()
    )
    assert np.mean([kept_by_id[n] for n in kept_by_id if not is_corrupted[n]]) >= 0.98
    assert np.mean([kept_by_id[n] for n in kept_by_id if is_corrupted[n]]) <= 0.02
    assert kept_by_id[1199]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        QualityModel.fit(docs_df, spark.createDataFrame([(1, 0)], LABELS_SCHEMA))
        .judge(docs_df)
        .isEmpty()
    )


def test_anomaly_score_is_high_for_outliers_and_half_for_constant_training_data():
    rows = np.random.default_rng(0).normal(size=(1000, 3))
    forest = IsolationForest.fit(rows, np.ones(1000, bool))
    inlier_score, outlier_score = forest.scores(np.array([[0.0, 0, 0], [5, -5, 5]]))
    assert inlier_score < 0.45 and outlier_score > 0.65
    constant_forest = IsolationForest.fit(np.zeros((300, 3)), np.ones(300, bool))
    assert np.allclose(constant_forest.scores(rows), 0.5)
