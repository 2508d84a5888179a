"""Skew-resistant joins, range expansion and running aggregates."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from framevec.schema import quoted
from framevec.session import cut_and_measure, shuffle_width, task_slots

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 100_000
# Hot keys are hashed into this many buckets, which bounds the size of the broadcast salt table.
KEY_HASHES = 1 << 20
MAX_SALTS = 10_000
RANGE_PIECE = 4096

# Expected number of sampled rows for a key large enough to fill one task.
_HEAVY_KEY_SAMPLE_HITS = 1000
_FIXED_WIDTH_TYPES = (BooleanType, NumericType, TimestampType)
_ORDERED_TYPES = (IntegralType, StringType)


def _row_size_terms(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield SQL terms that sum to a row's in-memory size in bytes. Arrays must be numeric."""
    for field in schema:
        name = prefix + quoted(field.name)
        yield "16"
        if isinstance(field.dataType, StructType):
            yield from _row_size_terms(field.dataType, f"{name}.")
        elif isinstance(field.dataType, ArrayType):
            yield f"8 * zeroifnull(array_size({name}))"
        elif not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            yield f"zeroifnull(octet_length({name}))"


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with ``lookup_df``, which has few rows per key.

    A sampling pass detects hot keys. Their rows are salted across several tasks, and the matching
    lookup rows are replicated for each salt. Any number of hot keys is supported; only the few keys
    whose hash collides with a hot key are salted unnecessarily. Sampling affects only partitioning,
    so the result always matches a regular join. ``fan_out`` is the number of output rows that one
    input row can produce. ``how`` must be an inner join or any type of left join.
    """
    on = list(on)
    fraction = min(1.0, _HEAVY_KEY_SAMPLE_HITS * fan_out / ROWS_PER_TASK)
    n_salts = F.ceil(F.count("*") * (fan_out / fraction / ROWS_PER_TASK))
    hot_keys = (
        rows.select(on)
        .sample(fraction, seed=0)
        .groupBy(on)
        .agg(F.least(n_salts, F.lit(MAX_SALTS)).alias("_salts"))
        .where("_salts > 1")
    )
    hot_keys, metrics = cut_and_measure(hot_keys, n_keys=F.count(F.lit(1)))
    if not metrics["n_keys"]:
        # Without a hint, Spark may underestimate the size of exploded rows and broadcast them.
        return rows.join(lookup_df.hint("merge"), on, how)
    # Cast to a common type, since equal keys of different types can hash differently.
    key_schema = rows.select(on).union(lookup_df.select(on)).schema
    join_keys = (F.col(key).cast(field.dataType) for key, field in zip(on, key_schema))
    key_hash = F.pmod(F.xxhash64(*join_keys), F.lit(KEY_HASHES)).alias("_hash")
    salt_counts = F.broadcast(
        hot_keys.groupBy(key_hash).agg(F.max("_salts").alias("_salts"))
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        with_counts = df.select("*", key_hash).join(salt_counts, "_hash", "left")
        return with_counts.drop("_hash").fillna(1, "_salts")

    scalar_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, _FIXED_WIDTH_TYPES + _ORDERED_TYPES)
    ]
    salted = add_salt_count(rows).withColumn(
        "_salt", F.pmod(F.xxhash64(*scalar_cols), "_salts")
    )
    replicated = add_salt_count(lookup_df).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    joined = salted.drop("_salts").join(
        replicated.drop("_salts").hint("merge"), [*on, "_salt"], how
    )
    return joined.drop("_salt")


class LookupTable:
    """A materialized lookup table with one row per key, for joining to large tables.

    A small lookup table is broadcast to avoid shuffling the large table. Otherwise the join is
    salted. ``on`` defaults to all columns. The values of any ``metrics`` are stored in ``measured``.
    """

    def __init__(
        self, df: DataFrame, on: Sequence[str] | None = None, **metrics: Column
    ):
        self.on = list(on or df.columns)
        n_bytes = F.expr(
            f"zeroifnull(sum(32 + {' + '.join(_row_size_terms(df.schema))}))"
        )
        self.facts, self.measured = cut_and_measure(df, n_bytes=n_bytes, **metrics)
        self.is_empty = self.measured["n_bytes"] == 0
        self.is_small = self.measured["n_bytes"] <= BROADCAST_BYTES

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small:
            return rows.join(F.broadcast(self.facts), self.on, how)
        return salted_join(rows, self.facts, self.on, how)

    def prefilter(self, rows: DataFrame) -> DataFrame:
        """Drop unmatched rows if a broadcast semi join is possible; otherwise return all rows."""
        return self.join(rows, "left_semi") if self.is_small else rows


def spread(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition across all tasks before work that is expensive relative to the input size."""
    return rows.repartition(shuffle_width(rows.sparkSession), *by)


def highest(rows: DataFrame, column: str) -> Any:
    """Return a column's maximum, or None if it has no values. Avoids the shuffle of ``max``."""
    top_row = rows.select(quoted(column)).orderBy(F.desc(quoted(column))).first()
    return top_row[0] if top_row else None


def has_few_files(rows: DataFrame) -> bool:
    """Return whether the table has fewer input files than the cluster has task slots."""
    return len(rows.inputFiles()) < task_slots(rows.sparkSession)


def repartition_if_few_files(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition a small table to parallelize costly per-row work. A large one is not shuffled."""
    return (
        rows.repartition(task_slots(rows.sparkSession), *by)
        if has_few_files(rows)
        else rows
    )


def explode_range(
    rows: DataFrame, name: str, start: Column, stop: Column, id_cols: Sequence[str]
) -> DataFrame:
    """Repeat each row once per integer in ``[start, stop)``, stored in column ``name``.

    Long ranges are split into chunks and distributed across tasks. ``id_cols`` identify a row.
    """
    first = start.cast("bigint")
    last = stop.cast("bigint") - 1
    chunks = rows.where(stop > start).withColumn(
        "_piece", F.explode(F.sequence(first, last, F.lit(RANGE_PIECE)))
    )
    chunk_start = F.col("_piece")
    values = F.sequence(chunk_start, F.least(chunk_start + (RANGE_PIECE - 1), last))
    return (
        spread(chunks, *id_cols, chunk_start)
        .withColumn(name, F.explode(values))
        .drop("_piece")
    )


def add_running_aggregates(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per ``key``, up to and including each row in ``order``.

    A window partitioned by key would send all rows of a key to one task. Instead, rows are
    range-partitioned evenly regardless of skew, and each partition is aggregated independently.
    A key that spans partitions is then joined with the totals of its preceding partitions, which
    takes at most one lookup row per partition.
    """
    maxima = maxima or {}
    partitioned = rows.repartitionByRange(key, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Range boundaries are sampled, so checkpoint to keep them stable across both uses below.
    partial_aggs, metrics = cut_and_measure(
        partitioned.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
            | {
                name: F.max(value).over(running_window)
                for name, value in maxima.items()
            }
        ),
        last_slice=F.max("_slice"),
    )
    if not metrics["last_slice"]:
        return partial_aggs.drop("_slice")

    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = partial_aggs.groupBy(key, "_slice").agg(
        F.count(F.lit(1)).over(preceding_window).alias("_n_earlier"),
        *(
            F.sum(F.sum(value)).over(preceding_window).alias(f"_{name}")
            for name, value in sums.items()
        ),
        *(
            F.max(F.max(name)).over(preceding_window).alias(f"_{name}")
            for name in maxima
        ),
    )
    joined = LookupTable(
        preceding_totals.where("_n_earlier > 0"), [key, "_slice"]
    ).join(partial_aggs, "left")
    return joined.select(
        *rows.columns,
        *((F.col(name) + F.zeroifnull(f"_{name}")).alias(name) for name in sums),
        *(F.greatest(name, f"_{name}").alias(name) for name in maxima),
    )
