"""A checkpointed DataFrame of vectors for multi-pass training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.batches import (
    Batches,
    extend_batch,
    extend_schema,
    map_batches,
    to_matrix,
)
from framevec.session import cut_and_measure

FAN_IN = 32

BatchAggregator = Callable[[pa.RecordBatch, np.ndarray], Sequence[np.ndarray]]

_PARTIAL_SUMS_SCHEMA = pa.schema(
    {"task": pa.int32(), "sums": pa.list_(pa.list_(pa.float64()))}
)


def _add_up(terms: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    sums: list[np.ndarray] = []
    for term in terms:
        flattened = [np.ravel(part).astype(np.float64) for part in term]
        sums = (
            [total + part for total, part in zip(sums, flattened)]
            if sums
            else flattened
        )
    return sums


def _emit_partial_sums(sums: list[np.ndarray]) -> Batches:
    if sums:
        yield pa.record_batch(
            [[TaskContext.get().partitionId()], [sums]], schema=_PARTIAL_SUMS_SCHEMA
        )


def _sum_partials(partials: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    rows = (row for batch in partials for row in batch["sums"])
    return _add_up([part.values.to_numpy() for part in row] for row in rows)


def _aggregate_partition(
    measure: BatchAggregator, column: str, rows: Batches
) -> Batches:
    return _emit_partial_sums(
        _add_up(measure(batch, to_matrix(batch[column])) for batch in rows)
    )


def _merge_partials(partials: Batches) -> Batches:
    return _emit_partial_sums(_sum_partials(partials))


def _map_vector_batches(
    function: Callable, column: str, schema: pa.Schema, rows: Batches
) -> Batches:
    for batch in rows:
        yield extend_batch(batch, schema, **function(to_matrix(batch[column])))


def map_vectors(
    rows: DataFrame,
    column: str,
    function: Callable[[np.ndarray], dict],
    *,
    keep_vector: bool = False,
    **added: pa.DataType,
) -> DataFrame:
    """Add the columns that ``function`` computes from each batch's matrix of vectors."""
    schema = extend_schema(rows if keep_vector else rows.drop(column), **added)
    return map_batches(
        rows, partial(_map_vector_batches, function, column, schema), schema
    )


class VectorSet:
    """A DataFrame with a vector ``column``, computed once and checkpointed to shared storage."""

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        self.rows, metrics = cut_and_measure(
            rows, count=F.count(F.lit(1)), dim=F.max(F.array_size(column))
        )
        self.count: int = metrics["count"]
        self.dim: int = metrics["dim"] or 0

    def sample(self, size: int) -> np.ndarray:
        """Sample about ``size`` vectors in random order, to initialize or evaluate a model.

        Rows are selected by a hash of their other columns, so the sample is deterministic.
        """
        sample_key = (
            F.pmod(F.xxhash64(*self.rows.drop(self.column).columns), F.lit(2**53))
            / 2**53
        )
        keyed_df = self.rows.select(sample_key.alias("draw"), self.column)
        sampled = (
            keyed_df.where(F.col("draw") * self.count < size).toArrow().sort_by("draw")
        )
        return to_matrix(sampled[self.column])

    def total(self, measure: BatchAggregator, *columns: str) -> list[np.ndarray]:
        """Sum the per-batch arrays from ``measure`` over all rows and return them flattened.

        Each batch holds the vector column and any extra ``columns``. Every task emits one partial
        sum, and tree aggregation ensures that no process receives more than a few dozen of them.
        """
        input_df = self.rows.select(self.column, *columns)
        partials_df = map_batches(
            input_df,
            partial(_aggregate_partition, measure, self.column),
            _PARTIAL_SUMS_SCHEMA,
        )
        n_partials = self.rows.rdd.getNumPartitions()
        while n_partials > FAN_IN:
            n_partials = math.ceil(n_partials / FAN_IN)
            partials_df = map_batches(
                partials_df.repartition(n_partials, "task"),
                _merge_partials,
                _PARTIAL_SUMS_SCHEMA,
            )
        return _sum_partials(partials_df.toArrow().to_batches())
