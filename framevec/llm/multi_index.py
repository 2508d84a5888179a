"""Approximate nearest neighbour search by multi-index hashing.

1. A rotation is learnt from a bounded sample and used to encode every vector as a binary code.
2. A few trial vectors are searched by brute force. The Hamming radius is the smallest that reaches
   the target recall on them, so it shrinks as the table grows or becomes more clustered.
3. The codes are partitioned into regions, and a query probes only the regions within its radius.
4. Each region's vectors are hash-partitioned into shards and its queries into blocks. Both are
   bounded in size and independent of vector values, so duplicates cannot cause a hot partition.
5. For each shard and block, a task indexes every substring of the shard's codes, retrieves all
   codes within the radius of each query, and reranks them by exact distance. It emits only the
   top k per query. Duplicate vectors are indexed only if they can win a tie-break.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from framevec.batches import (
    Batches,
    extend_batch,
    extend_schema,
    map_batches,
    to_binary,
    to_bytes,
    to_matrix,
)
from framevec.errors import ConfigError
from framevec.llm.code_regions import RegionStats, choose_pivots, nearest_pivots
from framevec.llm.hamming import (
    SUBSTRING_BITS,
    RotationHasher,
    SubstringTables,
    hamming,
)
from framevec.llm.steps import checkpoint_and_cleanup
from framevec.operators.skew import spread
from framevec.session import cut_and_measure, task_slots

# A shard has about one row per hash table bucket, capped at SHARD_VALUES vector components.
SHARD_ROWS = 1 << SUBSTRING_BITS
SHARD_VALUES = 8 << 20
# Per-task memory limits: the number of query-row pairs and component differences held at once.
_PAIR_BATCH_SIZE = 1 << 21
_VALUE_BATCH_SIZE = 1 << 17

_TRIAL_SCHEMA = pa.schema(
    {"ticket": pa.int64(), "score": pa.float64(), "n_flipped": pa.int32()}
)
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "ticket": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_RECALL_SCHEMA = "query_id bigint, n_true bigint, n_found bigint"


class MultiIndex:
    """A binary code index for Euclidean search over ``vectors`` (``vec_id``, ``embedding``).

    Codes have ``n_bits`` bits, a multiple of 64. The rotation is learnt from up to ``sample_rows``
    rows. Another ``trial_rows`` are searched by brute force to calibrate the ``radius`` that meets
    the target ``recall`` on their ``n_neighbours`` nearest. ``trial_recall`` is the recall achieved.
    The same sample provides pivots for up to ``n_regions`` regions, by default one per full shard.
    Regions never affect the result, and reduce work only if the vectors are clustered.

    A row is excluded, both as a query and as a neighbour, if its id is null or its vector is null,
    empty or zero, has a null or non-finite component, or does not have the most common dimension
    (the smallest, if tied). Duplicate rows are treated as separate rows. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_neighbours: int = 10,
        recall: float = 0.98,
        n_bits: int = 128,
        sample_rows: int = 4096,
        trial_rows: int = 256,
        seed: int = 0,
        n_regions: int | None = None,
    ):
        sizes = (
            n_neighbours,
            n_bits,
            sample_rows,
            trial_rows,
            1 if n_regions is None else n_regions,
        )
        if min(sizes) < 1 or not 0 < recall <= 1:
            raise ConfigError("an index needs positive sizes, and a recall in (0, 1]")
        if n_bits % 64:
            raise ConfigError("codes need a multiple of 64 bits")
        self.n_neighbours = n_neighbours
        self.n_bits = n_bits
        self.radius, self.trial_recall = n_bits, 1.0
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("dim"))
            .count()
        )
        self.dim, self.n_rows = dim_counts.orderBy(F.desc("count"), "dim").first() or (
            0,
            0,
        )
        if not self.n_rows:
            return
        sample = _sample_by_hash(
            self._fitting(vectors), self.n_rows, trial_rows + sample_rows, seed
        )
        train_vectors = to_matrix(sample["embedding"])[-sample_rows:]
        self.rotation = RotationHasher.learn(train_vectors, n_bits, seed)
        n_regions = n_regions or math.ceil(self.n_rows / self._room(SHARD_ROWS))
        self._pivots = choose_pivots(self.rotation.encode(train_vectors), n_regions)
        self.rows, _ = self._coded(vectors)
        self.regions = RegionStats(self._pivots, self.rows)
        if distances := sorted(self._bits_to_true_neighbours(sample[:trial_rows])):
            self.radius = distances[math.ceil(recall * len(distances)) - 1]
            self.trial_recall = sum(
                distance <= self.radius for distance in distances
            ) / len(distances)

    def search(self, queries: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
        """Return each query's approximate nearest neighbours, excluding rows with its own id.

        The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the Euclidean
        distance in double precision. Ties are broken by ascending ``vec_id``. A query with too few
        rows within the radius is retried with larger radii, so it gets ``n_neighbours`` rows, or
        all rows if there are fewer. Duplicate queries each get their own results. The result is
        empty if either input is empty. ``shard_rows`` affects performance only, not the result.
        """
        empty_df = queries.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0)
        results = (
            self._answers(*self._coded(queries), shard_rows) if self.n_rows else ()
        )
        return reduce(
            DataFrame.union, (df.select(empty_df.columns) for df in results), empty_df
        )

    def measure_recall(self, queries: DataFrame) -> DataFrame:
        """Count, per ``query_id``, the exact neighbours (``n_true``) and those found (``n_found``).

        ``trial_recall`` is measured on the rows used to calibrate the radius, so it says nothing
        about out-of-distribution queries. This method also runs an exact search for each query,
        shard by shard. A row that ties with a true neighbour counts as a hit. Queries are handled
        as in :meth:`search`, and those without any neighbour are omitted.
        """
        if not self.n_rows:
            return queries.sparkSession.createDataFrame([], _RECALL_SCHEMA)
        encoded_queries, n_queries = self._coded(queries)
        exact = self._nearest_within(self.n_bits, encoded_queries, SHARD_ROWS)
        approximate = (
            df.withColumn("is_true", F.lit(False))
            for df in self._answers(encoded_queries, n_queries)
        )
        combined = reduce(
            DataFrame.unionByName, approximate, exact.withColumn("is_true", F.lit(True))
        )
        query_stats = combined.groupBy("ticket", "query_id").agg(
            F.expr("count_if(is_true) AS n_true"),
            F.expr("max(score) FILTER (WHERE is_true) AS furthest"),
            F.expr("collect_list(score) FILTER (WHERE NOT is_true) AS scores"),
        )
        n_found = "bigint(size(filter(scores, it -> it <= furthest))) AS n_found"
        return query_stats.selectExpr("query_id", "n_true", n_found)

    def _answers(
        self, pending: DataFrame, n_pending: int, shard_rows: int = SHARD_ROWS
    ) -> Iterator[DataFrame]:
        """Yield ranked results for completed queries, retrying the rest with a larger radius."""
        radius = self.radius
        step = self.n_bits // SUBSTRING_BITS
        while n_pending:
            neighbours, metrics = cut_and_measure(
                self._nearest_within(radius, pending, shard_rows),
                n_served=F.count_if(F.col("rank") == self.n_neighbours),
            )
            n_pending = n_pending - metrics["n_served"] if radius < self.n_bits else 0
            if n_pending:
                completed = neighbours.where(F.col("rank") == self.n_neighbours).select(
                    "ticket"
                )
                neighbours = neighbours.join(
                    completed.hint("merge"), "ticket", "left_semi"
                )
                pending = checkpoint_and_cleanup(
                    pending.join(completed.hint("merge"), "ticket", "left_anti")
                )
            yield neighbours
            radius = min(self.n_bits, radius + step)
            step = 2 * step

    def _room(self, shard_rows: int) -> int:
        return max(1, min(shard_rows, SHARD_VALUES // self.dim))

    def _fitting(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).where(F.size("embedding") == self.dim)

    def _coded(self, vectors: DataFrame) -> tuple[DataFrame, int]:
        """Return valid rows with ``code``, ``region`` and a unique ``ticket``, and their count."""
        rows = self._fitting(vectors)
        schema = extend_schema(
            rows, code=pa.binary(), region=pa.int32(), reach=pa.int32()
        )
        encoded = map_batches(
            rows, partial(_add_codes, self.rotation, self._pivots, schema), schema
        )
        with_row_ids = encoded.withColumn("ticket", F.monotonically_increasing_id())
        checkpointed, metrics = cut_and_measure(with_row_ids, n_rows=F.count("ticket"))
        return checkpointed, metrics["n_rows"]

    def _bits_to_true_neighbours(self, trials: pa.Table) -> list[int]:
        vectors = to_matrix(trials["embedding"])
        trial_arrays = (
            np.array(trials["vec_id"]),
            vectors,
            self.rotation.encode(vectors),
        )
        candidates = map_batches(
            self.rows,
            partial(_brute_force_search, *trial_arrays, self.n_neighbours),
            _TRIAL_SCHEMA,
        )
        nearest = self._best_per_ticket(candidates, "n_flipped")
        return [row.n_flipped for row in nearest.collect()]

    def _best_per_ticket(self, rows: DataFrame, tie_break: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("ticket").orderBy("score", tie_break)
        )
        return rows.withColumn("rank", rank).where(F.col("rank") <= self.n_neighbours)

    def _nearest_within(
        self, radius: int, queries: DataFrame, shard_rows: int
    ) -> DataFrame:
        max_rows = self._room(shard_rows)
        rows_per_slot = math.ceil(self.n_rows / task_slots(queries.sparkSession))
        probes, n_probes = self.regions.visits(queries, radius)
        n_shards = _partition_count(self.regions.sizes, min(max_rows, rows_per_slot))
        n_blocks = _partition_count(n_probes, max_rows)
        shards = self.rows.withColumn("shard", _hash_partition_id(n_shards)).drop(
            "reach", "ticket"
        )
        blocks = probes.withColumn("block", _hash_partition_id(n_blocks))
        cogroup_keys = "region", "shard", "block"
        shards, blocks = (
            spread(rows, *cogroup_keys).groupBy(*cogroup_keys)
            for rows in (
                _replicate_across_partitions(shards, "block", n_blocks),
                _replicate_across_partitions(blocks, "shard", n_shards),
            )
        )
        n_neighbours = self.n_neighbours

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, radius, n_neighbours)

        candidates = shards.cogroup(blocks).applyInArrow(
            search_shard, from_arrow_schema(_NEIGHBOUR_SCHEMA)
        )
        return self._best_per_ticket(candidates, "vec_id")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN sorts above infinity, and array_max and array_min ignore nulls.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(
        f"""vec_id IS NOT NULL AND {max_abs} > 0 AND {max_abs} < double('inf')
            AND array_contains(embedding, float('inf')) IS NOT NULL"""
    )


def _sample_by_hash(rows: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    """Sample the ``size`` rows with the lowest hashes out of ``n_rows``.

    A plain top-k would send ``size`` vectors from every task to a single one. To avoid that, rows
    are first filtered by a hash threshold, which is raised if duplicates leave too few below it.
    """
    row_hash = F.xxhash64(F.lit(seed), "vec_id", "embedding")
    fraction = 2 * size / n_rows
    while True:
        threshold = min(int(fraction * 2**64), 2**64 - 1) - 2**63
        sample = (
            rows.where(row_hash <= threshold).orderBy(row_hash).limit(size).toArrow()
        )
        if len(sample) == size or fraction >= 1:
            return sample
        fraction *= 16


def _partition_count(counts: np.ndarray, max_rows: int) -> Column:
    """Return the number of partitions for a row's ``region``, given the row count per region."""
    return F.lit((-(-counts // max_rows)).astype(np.int32))[F.col("region")]


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("ticket"), n_partitions).cast("int")


def _replicate_across_partitions(
    rows: DataFrame, column_name: str, n_partitions: Column
) -> DataFrame:
    return rows.withColumn(
        column_name,
        F.explode(F.when(n_partitions > 0, F.sequence(F.lit(0), n_partitions - 1))),
    )


def _add_codes(
    rotation: RotationHasher, pivots: np.ndarray, schema: pa.Schema, batches: Batches
) -> Batches:
    for batch in batches:
        codes = rotation.encode(to_matrix(batch["embedding"]))
        yield extend_batch(
            batch, schema, code=to_binary(codes), **nearest_pivots(codes, pivots)
        )


def _to_numpy_arrays(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["vec_id"].to_numpy(),
        to_matrix(rows["embedding"]),
        to_bytes(rows["code"]).copy(),
    )


def _brute_force_search(
    trial_ids: np.ndarray,
    trials: np.ndarray,
    trial_codes: np.ndarray,
    limit: int,
    batches: Batches,
) -> Batches:
    """Yield each trial vector's exact nearest neighbours per batch, with Hamming distances."""
    centre = np.median(trials, axis=0)
    for batch in batches:
        ids, vectors, codes = _to_numpy_arrays(batch)
        # Squared distance, omitting a term that is constant across rows.
        scores = (
            np.square(vectors - centre).sum(1)
            - 2 * (trials - centre) @ (vectors - centre).T
        )
        scores[trial_ids[:, None] == ids] = np.inf
        nearest = np.argpartition(scores, min(limit, len(ids)) - 1)[:, :limit]
        trial_idx, neighbour_idx = np.nonzero(trial_ids[:, None] != ids[nearest])
        row_idx = nearest[trial_idx, neighbour_idx]
        columns = [
            trial_idx,
            scores[trial_idx, row_idx],
            hamming(trial_codes[trial_idx], codes[row_idx]),
        ]
        yield pa.record_batch(columns, schema=_TRIAL_SCHEMA)


def _search_shard(
    shard: pa.Table, block: pa.Table, radius: int, limit: int
) -> pa.Table:
    """Return the shard's ``limit`` nearest rows within the radius for each query in the block."""
    if not len(shard) or not len(block):
        return _NEIGHBOUR_SCHEMA.empty_table()
    ids, vectors, codes = _to_numpy_arrays(
        pa.concat_batches(shard.sort_by("vec_id").to_batches())
    )
    candidate_idx = _prune_duplicate_vectors(ids, vectors, limit)
    ids = ids[candidate_idx]
    vectors = vectors[candidate_idx]
    codes = codes[candidate_idx]
    tables, results = SubstringTables(codes), []
    for batch in block.to_batches(max(1, _PAIR_BATCH_SIZE // len(ids))):
        query_ids, queries, query_codes = _to_numpy_arrays(batch)
        query_idx, row_idx = tables.within(query_codes, radius)
        is_not_self = query_ids[query_idx] != ids[row_idx]
        query_idx = query_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        scores = _euclidean_distances(queries, query_idx, vectors, row_idx)
        # Pairs are ordered by query and then by id, and the stable sort keeps that order for ties.
        order = np.lexsort((scores, query_idx))
        top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < limit]
        query_keys = batch["ticket"].take(query_idx[top_k])
        columns = [
            query_keys,
            query_ids[query_idx[top_k]],
            ids[row_idx[top_k]],
            scores[top_k],
        ]
        results.append(pa.record_batch(columns, schema=_NEIGHBOUR_SCHEMA))
    return pa.Table.from_batches(results)


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of rows with one of the ``limit + 1`` lowest ids for their vector.

    Rows must be sorted by id. A query excludes only its own id, so every pruned row would lose the
    tie-break to at least ``limit`` rows.
    """
    vector_bytes = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
    _, group_ids = np.unique(vector_bytes, return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    group_ids, ids = group_ids[order], ids[order]
    id_ranks = np.cumsum(ids != np.roll(ids, 1))
    return np.sort(
        order[id_ranks - id_ranks[group_ids.searchsorted(group_ids)] <= limit]
    )


def _euclidean_distances(
    queries: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    squared_distances = np.empty(len(row_idx))
    chunk_size = max(1, _VALUE_BATCH_SIZE // vectors.shape[1])
    for start in range(0, len(row_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        squared_distances[chunk] = np.square(
            queries[query_idx[chunk]] - vectors[row_idx[chunk]]
        ).sum(axis=1)
    return np.sqrt(squared_distances)
