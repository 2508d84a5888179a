from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from framevec.llm import fingerprints
from framevec.llm.fingerprints import (
    compare_sketches,
    compare_fingerprints,
    serialize_sketch,
    build_sketch,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset, make_documents_df


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def hash_paragraphs(paragraphs) -> list[int]:
    digests = (
        xxhash.xxh64_digest(paragraph.encode(), seed=42) for paragraph in paragraphs
    )
    return sorted(int.from_bytes(digest, signed=True) for digest in digests)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(1)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    for size in range(1, 200):
        pairs.append(
            tuple(
                make_numbered_paragraphs(rng.sample(range(size), size * 3 // 4))
                for _ in range(2)
            )
        )
    pairs += [
        (
            make_numbered_paragraphs(range(20_000)),
            make_numbered_paragraphs(range(n, 20_000 + n)),
        )
        for n in (1, 15_000)
    ]
    pairs_df = spark.createDataFrame(pairs, "old string, new string")
    sketches_df = pairs_df.withColumns(
        {"a": build_sketch("old"), "b": build_sketch("new")}
    )
    serialized_df = sketches_df.select(
        *pairs_df.columns,
        compare_sketches(F.col("a"), F.col("b")).alias("found"),
        *(serialize_sketch(F.col(name)).alias(name) for name in "ab"),
    )
    return serialized_df.withColumn(
        "stored", compare_fingerprints(F.col("a"), F.col("b"))
    ).collect()


def test_sketch_decoding_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = plain.paragraphs(row.old)
        new = plain.paragraphs(row.new)
        assert row.found.removed == hash_paragraphs(old - new)
        assert row.found.added == hash_paragraphs(new - old)
        assert row.found.likeness == pytest.approx(plain.likeness(row.old, row.new))


def test_sketch_width_scales_with_diff_size_not_text_size(compared):
    small_diff, large_diff = compared[-2:]
    assert small_diff.found.width == fingerprints.DEFAULT_WIDTH
    assert large_diff.found.width * fingerprints.SKETCH_ROWS > 30_000
    assert max(len(row.a) for row in compared) < 1000


def test_fingerprints_match_iff_paragraph_sets_match(compared):
    for row in compared:
        assert (row.a == row.b) == (
            plain.paragraphs(row.old) == plain.paragraphs(row.new)
        )


def test_fingerprint_diff_matches_sketch_diff_or_is_null_over_capacity(compared):
    for row in compared:
        assert row.stored == (
            row.found if row.found.width == fingerprints.DEFAULT_WIDTH else None
        )


def test_null_fingerprints_and_mismatched_widths_return_null(spark):
    df = spark.createDataFrame(
        [("8", "16"), (None, "8"), ("8", None)], "a string, b string"
    )
    results = df.select(compare_fingerprints(F.col("a"), F.col("b"))).collect()
    assert [row[0] for row in results] == [None] * 3


@pytest.mark.parametrize(
    "rows", [[], [(1, "a\nb", "b"), (1, "a\nb", "b"), (None, None, "a")]]
)
def test_compares_versions_row_by_row(spark, rows):
    compared_df = fingerprints.compare_versions(
        make_documents_df(spark, rows, ", own string"), ["own"]
    )
    actual_df = compared_df.selectExpr(
        "doc_id", "text", "own", "row", "versions[0].difference.likeness"
    )
    assert to_multiset(actual_df) == to_multiset(
        (*row, "mine", plain.likeness(*row[1:])) for row in rows
    )
