from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from framevec.llm import recipe
from framevec.llm.mixing import Curriculum
from tests.llm import plain
from tests.llm.corpus import to_multiset, make_documents_df, make_edge_case_rows

SOURCE_COLUMN_DDL = ", source string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = ["web"] * 4 + ["Wiki", "", None, "é", "😀", "\uffff"]
    rows_with_source = [(*row, rng.choice(sources)) for row in make_edge_case_rows()]
    return rows_with_source + rows_with_source[:9] + [(1, None, "wordless")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return recipe.build_curriculum(make_documents_df(spark, rows, SOURCE_COLUMN_DDL))


def test_each_source_is_within_half_a_document_of_target(rows, mix):
    plan, sizes = mix.plan().collect(), Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.words(text))
    assert to_multiset(row[:3] for row in plan) == to_multiset(
        (i, s, len(plain.words(t))) for i, t, s in rows
    )
    for source, target in plain.compute_mix_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)


def test_training_order_matches_exploded_plan(mix):
    ordered = mix.training_order().collect()
    expected = [
        (row.doc_id, row.size, position)
        for row in mix.plan().collect()
        for position in row.positions
    ]
    actual = [(row.doc_id, len(plain.words(row.text)), row.position) for row in ordered]
    assert to_multiset(actual) == to_multiset(expected)
    assert [row.position for row in ordered] == sorted(row.position for row in ordered)
    assert [row.step for row in ordered] == list(range(len(ordered)))
    assert {(row.ticket, row.size) for row in ordered} == {("mine", "mine")}


def test_plan_is_independent_of_partitioning_and_extra_columns(spark, rows, mix):
    docs_df = make_documents_df(spark, rows[::-1], SOURCE_COLUMN_DDL).select(
        "source", "text", "doc_id"
    )
    repartitioned_mix = recipe.build_curriculum(docs_df.repartition(3))
    assert sorted(map(repr, repartitioned_mix.plan().collect())) == sorted(
        map(repr, mix.plan().collect())
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    cases = {
        "rising": ([0.0, 2.0], lambda t: t**2),
        "flat": ([1.0], lambda t: t),
        "late": ([None, -1.0, 4.0], lambda t: (2 * t - 1) ** 2),
    }
    sources = [*cases, "weightless", "unlisted"]
    docs_df = make_documents_df(
        spark,
        [(n, "two words", source) for source in sources for n in range(50)],
        SOURCE_COLUMN_DDL,
    )
    schedules = [(name, knots) for name, (knots, _) in cases.items()] + [
        ("weightless", [0.0])
    ]
    plan = (
        Curriculum(
            docs_df, spark.createDataFrame(schedules, SCHEDULES_SCHEMA), budget=9.0
        )
        .plan()
        .collect()
    )
    for source, (_, cdf) in cases.items():
        positions = np.array([row.positions[0] for row in plan if row.source == source])
        assert cdf(positions) == pytest.approx((np.arange(50) + 0.5) / 50)
    assert {(row.target, row.taken) for row in plan if row.source not in cases} == {
        (0, 0)
    }


def test_empty_input_returns_empty_mix(spark):
    mix = recipe.build_curriculum(make_documents_df(spark, [], SOURCE_COLUMN_DDL))
    assert mix.plan().collect() == mix.training_order().collect() == []
