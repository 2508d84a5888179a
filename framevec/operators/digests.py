"""Diff two large tables without joining them, by comparing per-group digests.

A group's digest is its row count and the XOR of its 64-bit row hashes. Both are partially
aggregated before the shuffle, so a group that matches in both tables costs one small row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from framevec.operators.skew import LookupTable
from framevec.session import cut_and_measure, cut_lineage

MISSING = "missing"
ALTERED = "altered"
SURPLUS = "surplus"

# Each key range is split into 2^FAN_OUT_BITS subranges.
FAN_OUT_BITS = 8
# Stop splitting once the mismatched ranges average at most this many rows.
LEAF_ROWS = 256


def union_expected_and_actual(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Union two tables that each have a ``digest``, flagging expected rows with ``is_wanted``."""
    tagged_dfs = expected.withColumn("is_wanted", F.lit(True)), actual.withColumn(
        "is_wanted", F.lit(False)
    )
    return DataFrame.unionByName(*tagged_dfs, allowMissingColumns=True)


def unequal_groups(both: DataFrame, group: str, **extents: Column) -> LookupTable:
    """Return the ``group`` values whose digests differ, with ``n_groups`` and ``n_rows`` metrics.

    ``extents`` are extra aggregates. The maximum of each over those groups is also a metric.
    """
    digests = both.groupBy(group).agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_wanted").alias("n_wanted"),
        F.bit_xor("digest").alias("difference"),
        *(agg_expr.alias(name) for name, agg_expr in extents.items()),
    )
    mismatched = digests.where("n_rows <> 2 * n_wanted OR difference <> 0")
    return LookupTable(
        mismatched.select(group, "n_rows", *extents),
        [group],
        n_groups=F.count(group),
        n_rows=F.zeroifnull(F.sum("n_rows")),
        **{name: F.max(name) for name in extents},
    )


def find_mismatched_keys(both: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return one row per mismatched ``key``, with its ``fault`` and any extra aggregates.

    A key is ``missing`` if it is only in the expected table, ``surplus`` if it is only in the
    actual table, and ``altered`` if it is in both with different digests.
    """
    mismatch_type = F.expr(
        f"""CASE WHEN every(is_wanted) THEN '{MISSING}' WHEN NOT any(is_wanted) THEN '{SURPLUS}'
                 WHEN bit_xor(digest) <> 0 THEN '{ALTERED}' END AS fault"""
    )
    return both.groupBy(key).agg(mismatch_type, *extra_aggs).where("fault IS NOT NULL")


def filter_to_mismatched_ranges(both: DataFrame, key: str) -> DataFrame:
    """Narrow the rows to small mismatched ``key`` ranges with a Merkle-style top-down search.

    Each level splits only the ranges that mismatched on the previous level, based on the span their
    keys actually cover: auto-generated keys form dense runs that lie far apart, and a level that
    only splits the gaps would scan all rows for no gain. The remaining rows are checkpointed
    whenever that at least halves the next level's input.

    Non-integer keys are bucketed by hash. If there are too many mismatched ranges to broadcast, the
    differences are widespread and the search stops, since it would not avoid a shuffle.
    """
    is_integer = isinstance(both.schema[key].dataType, IntegralType)
    numeric_key = F.col(key).cast("bigint") if is_integer else F.xxhash64(key)
    min_key = F.min(numeric_key)
    max_key = F.max(numeric_key)
    checkpointed, stats = cut_and_measure(
        both, low=min_key, high=max_key, n_rows=F.count(F.lit(1))
    )
    candidates = checkpointed
    n_checkpointed = stats["n_rows"]
    width = (stats["high"] or 0) - (stats["low"] or 0)
    while True:
        shift = max(0, width.bit_length() - FAN_OUT_BITS)
        key_range = F.shiftright(numeric_key, shift)
        mismatched = unequal_groups(
            candidates.withColumn("_range", key_range),
            "_range",
            width=max_key - min_key,
        )
        if not mismatched.is_small:
            return candidates
        candidates = mismatched.join(
            checkpointed.withColumn("_range", key_range), "left_semi"
        ).drop("_range")
        n_rows = mismatched.measured["n_rows"]
        width = mismatched.measured["width"] or 0
        if not shift or n_rows <= LEAF_ROWS * mismatched.measured["n_groups"]:
            return candidates
        if 2 * n_rows <= n_checkpointed:
            candidates = cut_lineage(candidates)
            checkpointed, n_checkpointed = candidates, n_rows
