"""Exact top-k search by cosine similarity.

Searches are sent to the tasks in pages of bounded size. Each task multiplies its candidate batches
by the page's query matrix and emits only rows that can still reach the top k, so the cross join is
never materialized.

A search has ``search_id``, a non-zero ``query_vector`` and a ``path_prefix`` (null for all paths).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framevec.batches import (
    Batches,
    group_indices_by_label,
    extend_batch,
    extend_schema,
    map_batches,
    to_matrix,
)
from framevec.functions.vectors import is_nonzero_vector, is_valid_vector
from framevec.session import cut_and_measure, cut_lineage

SEARCHES_PER_PAGE = 4096

# Yields (search indices, row indices) pairs: which searches in a page apply to which batch rows.
SearchScope = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]

_SEARCHES_PER_MATMUL = 256
_MATMUL_TOLERANCE = 1e-9
_MAX_PUSHDOWN_PREFIXES = 128


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine along the last axis. Unlike with matmul, equal vectors get equal scores."""
    norm_product = np.sqrt((left * left).sum(axis=-1)) * np.sqrt(
        (right * right).sum(axis=-1)
    )
    return (left * right).sum(axis=-1) / norm_product


def filter_valid_searches(searches_df: DataFrame, dim: int) -> DataFrame:
    """Keep the searches whose query vector is non-zero and has exactly ``dim`` finite values."""
    valid_df = searches_df.where(
        is_valid_vector(F.col("query_vector"), dim) & is_nonzero_vector("query_vector")
    )
    return valid_df.select("search_id", "query_vector", "path_prefix")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], tiebreak_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group by score, with ``rank``. Tasks prune before shuffling."""
    window = Window.partitionBy(*group_cols).orderBy(F.desc("score"), *tiebreak_cols)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


@dataclass(frozen=True)
class TopKSpec:
    """A top-``k`` search over a vector ``column``, with ties broken by ascending ``place`` columns.

    With ``one_per_video``, results are deduplicated to the highest-scoring row of each video.
    """

    column: str
    place: Sequence[str]
    k: int = 10
    one_per_video: bool = False

    def answer(
        self, candidates_df: DataFrame, page: pa.Table, scope: SearchScope
    ) -> DataFrame:
        """Rank the candidates within ``scope`` for one page of searches."""
        keys_df = candidates_df.select(*self.place)
        schema = extend_schema(keys_df, search_id=pa.int64(), score=pa.float64())
        scan_df = candidates_df if len(page) else candidates_df.limit(0)
        hits_df = map_batches(
            scan_df, partial(_scan_partition, self, page, scope, schema), schema
        )
        if self.one_per_video:
            hits_df = top_k_per_group(
                hits_df, ["search_id", "video_path"], self.place, 1
            )
        ranked_df = top_k_per_group(hits_df, ["search_id"], self.place, self.k)
        return ranked_df.select("search_id", "rank", *self.place, "score")


class _TopKAccumulator:
    """Per-task state of one search. Tracks a score threshold that ``k`` rows have already met."""

    def __init__(self, query: np.ndarray, k: int):
        self.query = query
        self.k = k
        self.floor = -np.inf

    def offer(
        self, approx_scores: np.ndarray, vectors: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the top rows, at most one per group.

        ``approx_scores`` come from a matrix product and can differ in the last bit between equal
        vectors, so they are only used to shortlist rows for exact rescoring.
        """
        shortlist = np.flatnonzero(approx_scores >= self.floor - _MATMUL_TOLERANCE)
        group_starts = np.flatnonzero(np.diff(group_ids[shortlist], prepend=-1))
        if len(group_starts) >= self.k:
            max_per_group = np.maximum.reduceat(approx_scores[shortlist], group_starts)
            self.floor = max(self.floor, np.partition(max_per_group, -self.k)[-self.k])
            shortlist = shortlist[
                approx_scores[shortlist] >= self.floor - _MATMUL_TOLERANCE
            ]
        scores = cosine_similarity(vectors[shortlist], self.query)
        order = np.argsort(-scores, kind="stable")
        _, first_per_group = np.unique(group_ids[shortlist[order]], return_index=True)
        top_indices = order[np.sort(first_per_group)[: self.k]]
        return shortlist[top_indices], scores[top_indices]


def _scan_partition(
    top: TopKSpec,
    page: pa.Table,
    scope: SearchScope,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    queries = to_matrix(page["query_vector"])
    search_ids = page["search_id"].to_numpy()
    unit_queries = normalize_rows(queries)
    accumulators = [_TopKAccumulator(query, top.k) for query in queries]

    def iter_hits(batch: pa.RecordBatch):
        all_vectors = to_matrix(batch[top.column])
        all_group_ids = np.arange(batch.num_rows)
        if top.one_per_video:
            all_group_ids = batch["video_path"].dictionary_encode().indices.to_numpy()
        for search_indices, row_indices in scope(batch):
            vectors = all_vectors[row_indices]
            group_ids = all_group_ids[row_indices]
            unit_vectors = normalize_rows(vectors)
            for chunk in map(list, batched(search_indices, _SEARCHES_PER_MATMUL)):
                for search_index, approx_scores in zip(
                    chunk, unit_queries[chunk] @ unit_vectors.T
                ):
                    top_indices, scores = accumulators[search_index].offer(
                        approx_scores, vectors, group_ids
                    )
                    yield row_indices[top_indices], scores, np.full(
                        len(top_indices), search_ids[search_index]
                    )

    for batch in batches:
        # Sort so that ties resolve to the earlier row and each video's rows are contiguous.
        batch = batch.sort_by([(name, "ascending") for name in top.place])
        if hits := list(iter_hits(batch)):
            row_indices, scores, ids = map(np.concatenate, zip(*hits))
            yield extend_batch(
                batch.take(row_indices), schema, search_id=ids, score=scores
            )


def run_paginated_searches(
    searches_df: DataFrame, search_page: Callable[[pa.Table], DataFrame]
) -> DataFrame:
    """Run the searches as one page if they fit; otherwise hash-partition them into pages."""
    page = searches_df.limit(SEARCHES_PER_PAGE + 1).toArrow()
    if len(page) <= SEARCHES_PER_PAGE:
        return search_page(page)
    searches_df, metrics = cut_and_measure(searches_df, count=F.count(F.lit(1)))
    n_pages = math.ceil(metrics["count"] / SEARCHES_PER_PAGE)
    page_number = F.pmod(F.xxhash64("search_id"), F.lit(n_pages))
    pages = (
        searches_df.where(page_number == number).toArrow() for number in range(n_pages)
    )
    return reduce(DataFrame.union, (cut_lineage(search_page(page)) for page in pages))


def _match_prefixes(prefixes: pa.ChunkedArray, batch: pa.RecordBatch):
    encoded = prefixes.combine_chunks().fill_null("").dictionary_encode()
    for prefix, search_indices in zip(
        encoded.dictionary, group_indices_by_label(encoded.indices.to_numpy())
    ):
        row_indices = pc.indices_nonzero(
            pc.starts_with(batch["video_path"], prefix.as_py())
        )
        if len(row_indices):
            yield search_indices, row_indices.to_numpy()


def _filter_by_prefixes(
    candidates_df: DataFrame, prefixes: pa.ChunkedArray
) -> DataFrame:
    """Push down a page's path prefixes so that the scan can skip folders that match none."""
    distinct_prefixes = prefixes.unique().to_pylist()
    if not all(distinct_prefixes) or len(distinct_prefixes) > _MAX_PUSHDOWN_PREFIXES:
        return candidates_df
    predicates = map(F.col("video_path").startswith, distinct_prefixes)
    return candidates_df.where(reduce(or_, predicates, F.lit(False)))


def exact_search(
    candidates_df: DataFrame, searches_df: DataFrame, top: TopKSpec
) -> DataFrame:
    """Score every candidate whose path starts with a search's prefix, and return the top k."""
    candidates_df = candidates_df.select(*top.place, top.column).where(
        is_nonzero_vector(top.column)
    )

    def search_page(page: pa.Table) -> DataFrame:
        prefixes = page["path_prefix"]
        return top.answer(
            _filter_by_prefixes(candidates_df, prefixes),
            page,
            partial(_match_prefixes, prefixes),
        )

    return run_paginated_searches(searches_df, search_page)
