from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from framevec.operators import skew
from framevec.retrieval.neighbours import limit_duplicate_vectors
from framevec.session import settings
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import (
    LARGE_DATA_SETTINGS,
    largest_partition_fraction,
    get_query_plan,
    count_shuffled_rows,
)


@pytest.fixture(autouse=True)
def small_limits(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(skew, "RANGE_PIECE", 16)
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half the rows share one key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN concat('k', id % 301) END AS key"
    return spark.range(4000).selectExpr(key_expr, "id", "id * 7919 % 1000 AS value")


@pytest.fixture
def facts(spark):
    return spark.createDataFrame(
        [("hot", 1), ("k5", 2), ("unused", 3)], "key STRING, fact INT"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, facts, how):
    assert_rows_equal(
        skew.salted_join(rows, facts, ["key"], how),
        collect_rows(rows.join(facts, "key", how)),
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(rows, facts):
    assert largest_partition_fraction(rows.join(facts, "key", "left")) >= 0.5
    assert (
        largest_partition_fraction(skew.salted_join(rows, facts, ["key"], "left"))
        < 0.22
    )


def test_salted_join_is_correct_and_balanced_when_hot_key_hashes_collide(
    rows, facts, monkeypatch
):
    monkeypatch.setattr(skew, "KEY_HASHES", 1)
    joined_df = skew.salted_join(rows, facts, ["key"], "left")
    assert_rows_equal(joined_df, collect_rows(rows.join(facts, "key", "left")))
    assert largest_partition_fraction(joined_df) < 0.22


def test_salted_join_matches_hot_keys_against_wider_key_type(spark):
    skewed_df = spark.range(600).selectExpr("smallint(id % 3) AS key", "id")
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2**40, "c")], "key BIGINT, fact STRING"
    )
    assert_rows_equal(
        skew.salted_join(skewed_df, lookup_df, ["key"]),
        collect_rows(skewed_df.join(lookup_df, "key")),
    )


def test_lookup_table_is_broadcast_only_below_size_threshold(rows, facts, monkeypatch):
    assert "BroadcastHashJoin" in get_query_plan(
        skew.LookupTable(facts, ["key"]).join(rows)
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    large_lookup = skew.LookupTable(facts, ["key"])
    assert (
        "SortMergeJoin" in get_query_plan(large_lookup.join(rows))
        and large_lookup.prefilter(rows) is rows
    )
    assert_rows_equal(large_lookup.join(rows), collect_rows(rows.join(facts, "key")))


def test_duplicate_vectors_are_limited_before_shuffle(spark):
    ids_df = spark.range(30_000, numPartitions=4)
    limited_df = limit_duplicate_vectors(
        ids_df.selectExpr("id AS asker", "array(float(id % 2)) AS vector"), 3
    )
    assert_rows_equal(limited_df.select("asker"), zip(range(2 * 3)))
    assert count_shuffled_rows(limited_df) == 4 * 2 * 3


def test_explode_range_spreads_long_range_across_partitions(spark):
    bounds = [
        ("long", -5, 3000),
        ("empty", 4, 4),
        ("reversed", 9, 2),
        ("one piece", 0, 16),
    ]
    ranges_df = spark.createDataFrame(bounds, "name STRING, low INT, high INT")
    exploded_df = skew.explode_range(
        ranges_df, "at", F.col("low"), F.col("high"), ["name"]
    )
    assert_rows_equal(
        exploded_df, [(*row, i) for row in bounds for i in range(*row[1:])]
    )
    assert largest_partition_fraction(exploded_df) < 0.22


def test_running_aggregates_match_window_partitioned_by_key(rows):
    filled_df = rows.fillna("none")
    sparse_id = F.when(F.col("id") % 500 == 0, F.col("id"))
    running_window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = filled_df.select(
        "*", F.sum("value").over(running_window), F.max(sparse_id).over(running_window)
    )
    result_df = skew.add_running_aggregates(
        filled_df, "key", ["value", "id"], {"sum": F.col("value")}, {"max": sparse_id}
    )
    assert_rows_equal(result_df, collect_rows(expected_df))
