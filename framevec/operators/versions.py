"""Deduplicate redelivered rows and stale versions left by reruns.

Duplicates are rare and rows are wide, so the keys are counted first and rows with a unique key
skip the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framevec.batches import Batches, extend_schema, map_batches
from framevec.operators import skew
from framevec.operators.bloom import split_by_bloom_filter
from framevec.schema import quoted


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row by ``order`` for each ``key``. ``count_as`` adds the key's row count.

    Uses an aggregate rather than a window to get map-side partial aggregation, so a hot key
    shuffles only one row per task.
    """
    value_cols_sql = ", ".join(quoted(name) for name in rows.columns if name not in key)
    order_sql = ", ".join(map(quoted, order))
    latest = F.expr(f"max_by(struct({value_cols_sql}), ({order_sql})) AS _latest")
    aggregated = rows.groupBy(*key).agg(latest, F.count("*").alias("_count"))
    columns = [
        ("" if name in key else "_latest.") + quoted(name) for name in rows.columns
    ]
    return aggregated.selectExpr(
        columns + ([f"_count AS {quoted(count_as)}"] if count_as else [])
    )


def _find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> skew.LookupTable:
    """Return the keys with multiple rows, wrapped in a ``_key`` struct for null-safe joins."""
    key_counts = (
        rows.groupBy(*key)
        .agg(F.count("*").alias("_count"), *aggregates)
        .where("_count > 1")
    )
    duplicate_keys = key_counts.withColumn("_key", F.struct(*key)).drop("_count", *key)
    return skew.LookupTable(duplicate_keys, ["_key"], n_keys=F.count("_key"))


def _split_by_duplicate_keys(
    rows: DataFrame, duplicate_keys: skew.LookupTable
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a definitely unique key and possible duplicates."""
    keys = duplicate_keys.facts.select("_key.*")
    return split_by_bloom_filter(
        rows, keys, keys.columns, duplicate_keys.measured["n_keys"]
    )


def deduplicate_wide_rows(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
    *,
    suspects: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate wide rows like :func:`latest_per_key`, shuffling only possible duplicates.

    Keys are counted eagerly, so ``rows`` must be deterministic across reads. If given, ``suspects``
    is counted instead; every key that is duplicated in ``rows`` must also be duplicated there.

    Set ``partitions`` before a join on ``key``, which shuffles all rows anyway. The rows are then
    read once and deduplicated in a shuffle that the join reuses. All rows of a key go to one task,
    so use this only for keys with few rows each, such as primary keys.
    """
    if partitions:
        return latest_per_key(rows.repartition(partitions, *key), key, order, count_as)

    def add_count(unique_rows: DataFrame) -> DataFrame:
        return (
            unique_rows.withColumn(count_as, F.lit(1).cast("bigint"))
            if count_as
            else unique_rows
        )

    duplicate_keys = _find_duplicate_keys(rows if suspects is None else suspects, key)
    if duplicate_keys.is_empty:
        return add_count(rows)
    unique_rows, possible_duplicates = _split_by_duplicate_keys(rows, duplicate_keys)
    return add_count(unique_rows).unionByName(
        latest_per_key(possible_duplicates, key, order, count_as)
    )


def _deduplicate_within_batches(key: list[str], batches: Batches) -> Batches:
    for batch in batches:
        indexed_keys = pa.table(batch.select(key)).append_column(
            "_row", [np.arange(batch.num_rows)]
        )
        yield batch.take(
            indexed_keys.group_by(key)
            .aggregate([("_row", "min")])["_row_min"]
            .to_numpy()
        )


def drop_copies(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact duplicates caused by redelivery. Rows with the same ``key`` must be identical."""
    key = list(key)
    if rows.isStreaming:
        # Stateful deduplication sends all duplicates of a row to one task, so reduce them map-side.
        locally_deduped = map_batches(
            rows, partial(_deduplicate_within_batches, key), extend_schema(rows)
        )
        return locally_deduped.dropDuplicates(key)
    if skew.has_few_files(rows):
        # These rows need repartitioning anyway, and the same shuffle co-locates duplicates.
        return rows.dropDuplicates(key)
    duplicate_keys = _find_duplicate_keys(rows, key)
    if duplicate_keys.is_empty:
        return rows
    unique_rows, possible_duplicates = _split_by_duplicate_keys(rows, duplicate_keys)
    return unique_rows.unionByName(possible_duplicates.dropDuplicates(key))


def get_current_rows(
    rows: DataFrame, natural_key: Sequence[str], key: str = "id"
) -> DataFrame:
    """Drop rows superseded by reruns, keeping the highest auto-generated ``key`` per natural key.

    If there are too many duplicate keys to broadcast, a Bloom filter limits the shuffle to
    possible duplicates.
    """
    duplicate_keys = _find_duplicate_keys(
        rows, natural_key, F.max(key).alias("_newest")
    )
    if duplicate_keys.is_empty:
        return rows
    if duplicate_keys.is_small:
        joined = duplicate_keys.join(
            rows.withColumn("_key", F.struct(*natural_key)), "left"
        )
        is_current = F.isnull("_newest") | (F.col(key) == F.col("_newest"))
        return joined.where(is_current).drop("_key", "_newest")
    unique_rows, possible_duplicates = _split_by_duplicate_keys(rows, duplicate_keys)
    return unique_rows.unionByName(
        latest_per_key(possible_duplicates, natural_key, [key])
    )


def number_duplicates(rows: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Add ``copy_no``, the 1-based row number within each natural key, by ascending ``id``."""
    max_group_size = (
        rows.groupBy(*natural_key).count().agg(F.max("count")).first()[0] or 0
    )
    if max_group_size <= skew.ROWS_PER_TASK:
        oldest_first = Window.partitionBy(*natural_key).orderBy("id")
        return rows.withColumn("copy_no", F.row_number().over(oldest_first))
    keys = rows.select(F.struct(*natural_key).alias("place"), "id")
    numbered = skew.add_running_aggregates(
        keys, "place", ["id"], sums={"copy_no": F.lit(1)}
    )
    return rows.join(numbered.select("id", F.col("copy_no").cast("int")), "id")
