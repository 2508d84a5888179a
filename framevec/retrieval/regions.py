"""The vector index's coarse quantizer: a set of centroids small enough to send to every task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from framevec.batches import VECTOR_TYPE, to_list_array, to_matrix
from framevec.retrieval.codebooks import sums_by_label
from framevec.retrieval.search import normalize_rows
from framevec.retrieval.vector_set import VectorSet, map_vectors

KMEANS_ITERATIONS = 3

_MAX_SIMILARITY_BLOCK_VALUES = 1 << 22


def _iter_similarity_blocks(
    vectors: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    unit_vectors = normalize_rows(vectors).astype(np.float32)
    step = max(1, _MAX_SIMILARITY_BLOCK_VALUES // len(centres))
    return (
        unit_vectors[start : start + step] @ centres.T
        for start in range(0, len(unit_vectors), step)
    )


def _assign_to_centroids(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [block.argmax(axis=1) for block in _iter_similarity_blocks(vectors, centres)]
    )


def _sum_by_centroid(centres: np.ndarray, _batch: pa.RecordBatch, vectors: np.ndarray):
    return sums_by_label(
        normalize_rows(vectors), _assign_to_centroids(vectors, centres), len(centres)
    )


@dataclass(frozen=True)
class CoarseQuantizer:
    """Unit-length centroids, the row count of each region, and the number of regions to probe."""

    centres: np.ndarray
    n_rows: np.ndarray
    n_probes: int = 1

    @classmethod
    def fit(cls, vectors: VectorSet, seeds: np.ndarray) -> CoarseQuantizer:
        """Fit about ``count ** 0.25`` centroids with k-means (Lloyd's algorithm) over all rows.

        A trillion rows need only a thousand centroids. They are initialized from the first
        ``seeds``, which are randomly sampled rows, so dense areas get more centroids.
        """
        if not vectors.count:
            return cls(np.empty((0, 1), np.float32), np.empty(0, np.int64))
        sums = np.unique(seeds[: math.ceil(vectors.count**0.25)], axis=0)
        for _ in range(KMEANS_ITERATIONS):
            if sums.any():
                centres = normalize_rows(sums[sums.any(axis=1)]).astype(np.float32)
            counts, sums = vectors.total(partial(_sum_by_centroid, centres))
            sums = sums.reshape(centres.shape)
        return cls(centres[counts > 0], counts[counts > 0].astype(np.int64))

    def assign(self, df: DataFrame, column: str) -> DataFrame:
        """Add a ``region`` column with the index of each row's nearest centroid."""

        def assign_regions(vectors: np.ndarray) -> dict:
            return {"region": _assign_to_centroids(vectors, self.centres)}

        return map_vectors(
            df, column, assign_regions, keep_vector=True, region=pa.int32()
        )

    def depths(self, queries: np.ndarray) -> np.ndarray:
        """Return the number of probes each query needs to reach each region (its 1-based rank)."""
        similarity = np.concatenate(
            list(_iter_similarity_blocks(queries, self.centres))
        )
        return (-similarity).argsort(axis=1).argsort(axis=1) + 1

    def probes(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the regions to probe, nearest first, as parallel query and region index arrays.

        Each query probes ``n_probes`` regions, or more if those hold fewer than ``2 * k`` rows.
        """
        max_probes = min(max(self.n_probes, 2 * k), len(self.centres))
        similarities = _iter_similarity_blocks(queries, self.centres)
        ranked = np.concatenate(
            [(-block).argsort(axis=1)[:, :max_probes] for block in similarities]
        )
        rows_before = self.n_rows[ranked].cumsum(axis=1) - self.n_rows[ranked]
        is_probed = (np.arange(max_probes) < self.n_probes) | (rows_before < 2 * k)
        return np.nonzero(is_probed)[0], ranked[is_probed]

    def with_probes(self, df: DataFrame, column: str, k: int) -> DataFrame:
        """Add a ``regions`` column listing the regions to probe for each row's vector."""

        def select_probe_regions(queries: np.ndarray) -> dict:
            query_indices, regions = self.probes(queries, k)
            offsets = np.searchsorted(
                query_indices, np.arange(len(queries) + 1)
            ).astype(np.int32)
            return {
                "regions": pa.ListArray.from_arrays(offsets, regions.astype(np.int32))
            }

        return map_vectors(
            df,
            column,
            select_probe_regions,
            keep_vector=True,
            regions=pa.list_(pa.int32()),
        )

    def to_table(self) -> pa.Table:
        return pa.table(
            {
                "region": np.arange(len(self.centres)),
                "centre": to_list_array(self.centres).cast(VECTOR_TYPE),
                "n_rows": self.n_rows,
                "n_probes": np.full(len(self.centres), self.n_probes),
            }
        )

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> CoarseQuantizer:
        table = model_df.toArrow().sort_by("region")
        n_probes = int(table["n_probes"].to_numpy().max(initial=1))
        return cls(
            to_matrix(table["centre"], np.float32), table["n_rows"].to_numpy(), n_probes
        )
