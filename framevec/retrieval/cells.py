"""Inverted-file (IVF) index: each vector is assigned to a cell, and a search probes few cells.

At any table size, the number of cells is roughly the number of rows per cell. The cell centroids
are therefore stored as a table too, partitioned into regions, and a vector is compared only with
the centroids in nearby regions. Both levels are trained on all rows.

Probe counts are calibrated on the data by running an exact search for a few hundred sample
queries and measuring the ranks of the regions and cells that contain their true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framevec.batches import group_indices_by_label, to_list_array, to_matrix
from framevec.functions.vectors import is_nonzero_vector
from framevec.operators.pooling import mean_vectors
from framevec.operators.skew import LookupTable
from framevec.retrieval.matching import find_nearest_member
from framevec.retrieval.regions import CoarseQuantizer
from framevec.retrieval.search import (
    TopKSpec,
    run_paginated_searches,
    top_k_per_group,
    normalize_rows,
)
from framevec.retrieval.vector_set import VectorSet
from framevec.session import cut_lineage

N_TRIALS = 256
N_KMEANS_ITERATIONS = 3

_CELL_COLUMNS = ["region", "cell", "n_rows"]
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class IvfIndex:
    """A two-level IVF index that probes ``n_probes`` cells per query.

    ``cells`` has the columns ``region``, ``cell``, ``centre`` and ``n_rows``. ``filed`` holds the
    indexed rows, each with its assigned ``cell``.
    """

    regions: CoarseQuantizer
    cells: DataFrame
    filed: DataFrame
    n_probes: int = 1

    @classmethod
    def fit(cls, vectors: VectorSet) -> tuple[IvfIndex, np.ndarray]:
        """Index non-zero vectors. Returns the index and a normalized sample for calibration."""
        sample = normalize_rows(
            vectors.sample(4 * N_TRIALS + 2 * math.ceil(vectors.count**0.25))
        )
        regions = CoarseQuantizer.fit(vectors, sample)
        payload = F.struct(*vectors.rows.drop(vectors.column).columns).alias("asker")
        points = cut_lineage(
            regions.assign(vectors.rows, vectors.column).select(
                F.col("region").alias("group"),
                payload,
                F.col(vectors.column).alias("vector"),
            )
        )
        centroids = _init_centroids(points, vectors.count)
        for _ in range(N_KMEANS_ITERATIONS - 1):
            centroids = _update_centroids(
                centroids, find_nearest_member(centroids, points), vectors.dim
            )
        assignments = cut_lineage(find_nearest_member(centroids, points))
        cells = centroids.join(
            assignments.groupBy("member").count().hint("merge"), "member"
        ).selectExpr(
            "`group` AS region", "member AS cell", "vector AS centre", "count AS n_rows"
        )
        rows = assignments.selectExpr(
            "asker.*", f"vector AS {vectors.column}", "member AS cell"
        )
        return cls(regions, cells, rows), sample

    def calibrated(
        self, column: str, sample_queries: np.ndarray, k: int, recall: float
    ) -> IvfIndex:
        """Return a copy with probe counts tuned to reach ``recall`` at ``k`` on the sample."""
        cells = VectorSet(self.cells, "centre")
        if not len(sample_queries):
            regions = replace(self.regions, n_probes=len(self.regions.centres))
            return IvfIndex(regions, cells.rows, self.filed, max(cells.count, 1))
        all_query_ids = np.arange(len(sample_queries))
        page = pa.table(
            {"search_id": all_query_ids, "query_vector": to_list_array(sample_queries)}
        )
        ground_truth = TopKSpec(column, ["cell"], k).answer(
            self.filed.select("cell", column),
            page,
            lambda batch: [(all_query_ids, np.arange(len(batch)))],
        )
        ground_truth = ground_truth.join(cells.rows.hint("merge"), "cell").toArrow()
        query_ids = ground_truth["search_id"].to_numpy()
        directions = normalize_rows(sample_queries)[query_ids]
        thresholds = (
            directions * normalize_rows(to_matrix(ground_truth["centre"]))
        ).sum(axis=1) - _ROUNDING_TOLERANCE
        (cell_depths,) = cells.total(
            partial(_count_centroids_within_threshold, directions, thresholds)
        )
        region_depths = self.regions.depths(sample_queries)[
            query_ids, ground_truth["region"].to_numpy()
        ]
        # Split the allowed recall loss evenly between the two levels.
        n_regions, n_cells = (
            int(np.quantile(depths, (1 + recall) / 2, method="higher"))
            for depths in (region_depths, cell_depths)
        )
        return IvfIndex(
            replace(self.regions, n_probes=n_regions), cells.rows, self.filed, n_cells
        )

    def most_probes(self, k: int) -> int:
        return max(self.n_probes, 2 * k)

    def opened(self, scored: DataFrame, query_col: str, k: int) -> DataFrame:
        """Select each query's top ``n_probes`` cells, plus more as needed to cover ``2 * k`` rows."""
        ranked = top_k_per_group(scored, [query_col], ["cell"], self.most_probes(k))
        running_total = F.sum("n_rows").over(
            Window.partitionBy(query_col).orderBy("rank")
        )
        is_probed = (F.col("rank") <= self.n_probes) | (
            running_total - F.col("n_rows") < 2 * k
        )
        return (
            ranked.withColumn("is_opened", is_probed)
            .where("is_opened")
            .select(query_col, "cell")
        )

    def search(self, searches: DataFrame, spec: TopKSpec) -> DataFrame:
        """Score each query against only the rows in its probed cells. Scores are exact."""

        def search_page(page: pa.Table) -> DataFrame:
            query_ids = cell_ids = np.empty(0, np.int64)
            if len(page) and len(self.regions.centres):
                queries = page["query_vector"]
                indexed_queries = pa.table(
                    {"search_id": np.arange(len(page)), "query_vector": queries}
                )
                region_probes = self.regions.probes(to_matrix(queries), spec.k)
                cell_spec = TopKSpec("centre", _CELL_COLUMNS, self.most_probes(spec.k))
                scored = _search_groups(
                    cell_spec, self.cells, indexed_queries, "region", *region_probes
                )
                probed_cells = self.opened(scored, "search_id", spec.k).toArrow()
                query_ids, cell_ids = (
                    column.to_numpy() for column in probed_cells.columns
                )
            return _search_groups(spec, self.filed, page, "cell", query_ids, cell_ids)

        return run_paginated_searches(searches, search_page)


def _init_centroids(points: DataFrame, n_rows: int) -> DataFrame:
    """Initialize centroids from a hash-based sample of rows, with at least one per region."""
    candidates = points.select(
        "group", F.xxhash64("group", "vector").alias("member"), "vector"
    )
    sampled = candidates.where(F.pmod("member", F.lit(max(math.isqrt(n_rows), 1))) == 0)
    min_hashes = LookupTable(
        candidates.groupBy("group")
        .agg(F.min("member").alias("member"))
        .select("member")
    )
    return cut_lineage(
        sampled.unionByName(min_hashes.join(candidates)).dropDuplicates(["member"])
    )


def _update_centroids(
    centres: DataFrame, assignments: DataFrame, dim: int
) -> DataFrame:
    means = mean_vectors(assignments, ["member"], "vector", dim).where(
        is_nonzero_vector("mean")
    )
    joined = centres.join(means.hint("merge"), "member", "left")
    return cut_lineage(
        joined.withColumn("vector", F.coalesce("mean", "vector")).drop("mean")
    )


def _count_centroids_within_threshold(
    directions: np.ndarray,
    bars: np.ndarray,
    _batch: pa.RecordBatch,
    centres: np.ndarray,
) -> list[np.ndarray]:
    """Count, per direction, the centroids whose similarity meets its threshold in ``bars``."""
    chunks = np.array_split(normalize_rows(centres), len(centres) // N_TRIALS + 1)
    return [sum((chunk @ directions.T >= bars).sum(axis=0) for chunk in chunks)]


def _search_groups(
    spec: TopKSpec,
    rows: DataFrame,
    page: pa.Table,
    by: str,
    query_ids: np.ndarray,
    groups: np.ndarray,
) -> DataFrame:
    """For each query in ``page``, rank only the rows whose ``by`` value is one of its groups."""
    queries_by_group = {
        int(groups[indices[0]]): query_ids[indices]
        for indices in group_indices_by_label(groups)
    }
    candidates = rows.where(
        f"{by} IN ({', '.join(map(str, queries_by_group)) or 'NULL'})"
    )
    return spec.answer(candidates, page, partial(_group_scope, by, queries_by_group))


def _group_scope(by: str, askers_of: dict[int, Sequence[int]], batch: pa.RecordBatch):
    groups = batch[by].to_numpy()
    return (
        (askers_of[groups[indices[0]]], indices)
        for indices in group_indices_by_label(groups)
    )
