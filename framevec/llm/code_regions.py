"""Partition binary codes into regions, so that queries are routed only to regions that can match.

Each code belongs to the region of its nearest pivot, and a region's *reach* is the maximum distance
from its pivot to any of its codes. By the triangle inequality, a region has no code within
``radius`` bits of a query if the distance from its pivot to the query exceeds either the radius
plus the region's reach, or twice the radius plus the query's distance to the nearest pivot.
Pruning such regions therefore loses no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.batches import Batches, extend_batch, extend_schema, map_batches, to_bytes
from framevec.llm.hamming import hamming
from framevec.llm.words import lengths_to_offsets

# Number of code-to-pivot distances that a task holds in memory at a time.
_DISTANCE_BATCH_SIZE = 1 << 20


def choose_pivots(codes: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to ``n_pivots`` distinct codes by farthest-first traversal (Gonzalez, 1985)."""
    pivot_indices = [0]
    min_distances = hamming(codes, codes[0])
    while len(pivot_indices) < n_pivots and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, hamming(codes, codes[pivot_indices[-1]])
        )
    return codes[pivot_indices]


def nearest_pivots(codes: np.ndarray, pivots: np.ndarray) -> dict[str, np.ndarray]:
    """Return each code's nearest pivot (``region``) and its Hamming distance to it (``reach``)."""
    regions = np.concatenate(
        [distances.argmin(axis=1) for distances in _iter_pivot_distances(codes, pivots)]
    )
    return {"region": regions, "reach": hamming(codes, pivots[regions])}


class RegionStats:
    """The row count (``sizes``) and maximum reach of each region in ``df``, indexed by pivot."""

    def __init__(self, pivots: np.ndarray, df: DataFrame):
        self._pivots = pivots
        self.sizes, self._reaches = self._per_region(df, F.count("*"), F.max("reach"))

    def visits(
        self, queries_df: DataFrame, radius: int
    ) -> tuple[DataFrame, np.ndarray]:
        """Return one row per query and candidate ``region``, and the query count per region."""

        def route_queries(df: DataFrame) -> DataFrame:
            schema = extend_schema(df, region=pa.list_(pa.int32()))
            limits = np.where(self.sizes > 0, self._reaches + radius, -1)
            route = partial(_route, self._pivots, limits, radius, schema)
            return map_batches(df, route, schema).withColumn(
                "region", F.explode("region")
            )

        (query_counts,) = self._per_region(
            route_queries(queries_df.select("code")), F.count("*")
        )
        return route_queries(queries_df.drop("region", "reach")), query_counts

    def _per_region(self, df: DataFrame, *aggregations: Column) -> np.ndarray:
        values = np.zeros((len(aggregations), len(self._pivots)), np.int64)
        for region, *metrics in df.groupBy("region").agg(*aggregations).collect():
            values[:, region] = metrics
        return values


def _iter_pivot_distances(
    codes: np.ndarray, pivots: np.ndarray
) -> Iterator[np.ndarray]:
    step = max(1, _DISTANCE_BATCH_SIZE // len(pivots))
    return (
        hamming(codes[start : start + step, None], pivots)
        for start in range(0, len(codes), step)
    )


def _route(
    pivots: np.ndarray,
    limits: np.ndarray,
    radius: int,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    for batch in batches:
        start = 0
        for distances in _iter_pivot_distances(to_bytes(batch["code"]).copy(), pivots):
            excess_distances = distances - distances.min(axis=1, keepdims=True)
            is_candidate = (distances <= limits) & (excess_distances <= 2 * radius)
            regions = np.nonzero(is_candidate)[1].astype(np.int32)
            region_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(is_candidate.sum(axis=1)), regions
            )
            yield extend_batch(
                batch.slice(start, len(region_lists)), schema, region=region_lists
            )
            start += len(region_lists)
