from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framevec.llm import queries
from framevec.llm.code_regions import RegionStats, choose_pivots, nearest_pivots
from framevec.llm.hamming import RotationHasher, SubstringTables, hamming
from framevec.llm.multi_index import (
    MultiIndex,
    _prune_duplicate_vectors,
    _sample_by_hash,
)
from tests.llm import plain
from tests.llm.corpus import to_multiset, with_conflicting_columns
from tests.support.compare import assert_rows_equal


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )


def recall(actual: list, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("radius", [0, 3, 7, 8, 13, 30, 55, 128])
def test_probing_returns_exactly_the_codes_within_radius(radius):
    rng = np.random.default_rng(radius)
    codes = np.packbits(
        rng.random((3000, 128)) < rng.random((3000, 1)) ** 3 / 2, axis=1
    )
    matches = SubstringTables(codes).within(codes[:40], radius)
    assert np.array_equal(
        matches, np.nonzero(hamming(codes[:40, None], codes) <= radius)
    )


def test_learned_rotation_reduces_intra_cluster_hamming_distance(monkeypatch):
    rng = np.random.default_rng(0)
    sample = (
        rng.normal(size=(30, 80)).repeat(20, axis=0) + rng.normal(size=(600, 80)) / 4
    )

    def compute_intra_cluster_distance() -> float:
        codes = RotationHasher.learn(sample, 64, seed=0).encode(sample)
        return hamming(codes[0::2].copy(), codes[1::2].copy()).mean()

    trained_distance = compute_intra_cluster_distance()
    monkeypatch.setattr("framevec.llm.hamming.ROTATION_ROUNDS", 0)
    assert trained_distance < compute_intra_cluster_distance() / 2


def test_clustered_search_uses_small_radius_and_is_independent_of_shard_size(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(60, 24)).repeat(25, axis=0) + rng.normal(size=(1500, 24)) / 4
    )
    rows = list(enumerate((points + 5).astype(np.float32).tolist()))
    index = MultiIndex(make_vectors_df(spark, rows), sample_rows=400, trial_rows=60)
    # The last query is far from every cluster, so it has no candidates within the radius.
    queries_df = make_vectors_df(spark, [*rows[::15], (-1, [5.0] * 23 + [50.0])])
    results = index.search(queries_df).collect()
    assert index.radius < 32 and index.trial_recall >= 0.98 and len(results) == 101 * 10
    assert recall(results, plain.find_nearest_neighbours(rows, rows[::15], 10)) >= 0.9
    assert to_multiset(index.search(queries_df, shard_rows=60)) == to_multiset(results)


def test_measured_recall_matches_brute_force_comparison(spark):
    points = np.random.default_rng(2).normal(size=(900, 24)).astype(np.float32)
    rows = list(enumerate(points.tolist()))
    indexed_rows, query_rows = rows[40:], rows[:40]
    index = MultiIndex(make_vectors_df(spark, indexed_rows), recall=0.5, trial_rows=60)
    retrieved_pairs = {
        (row.query_id, row.vec_id)
        for row in index.search(make_vectors_df(spark, query_rows)).collect()
    }
    hits = [
        row[0]
        for row in plain.find_nearest_neighbours(indexed_rows, query_rows, 10)
        if (row[0], row[2]) in retrieved_pairs
    ]
    recall_df = index.measure_recall(
        make_vectors_df(spark, [*query_rows, query_rows[0], (-1, None)])
    )
    assert len(hits) < 40 * 10
    assert_rows_equal(
        recall_df,
        [(query_id, 10, hits.count(query_id)) for query_id in (0, *range(40))],
    )


def test_region_pruning_skips_most_candidates_without_changing_results(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 24)).repeat(30, axis=0) + rng.normal(size=(1200, 24)) / 4
    )
    rows = list(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    queries_df = make_vectors_df(spark, [*rows[::12], (-1, [9.0] * 24)])
    unpartitioned, partitioned = (
        MultiIndex(vectors_df, trial_rows=60, n_regions=n) for n in (1, 50)
    )
    assert to_multiset(partitioned.search(queries_df, shard_rows=20)) == to_multiset(
        unpartitioned.search(queries_df)
    )
    _, probe_counts = partitioned.regions.visits(partitioned.rows, partitioned.radius)
    assert probe_counts @ partitioned.regions.sizes < len(rows) ** 2 / 10


@pytest.mark.parametrize("radius", [0, 6, 25])
def test_query_probes_every_region_with_a_code_within_radius(spark, radius):
    rng = np.random.default_rng(radius)
    codes = np.packbits(rng.random((400, 128)) < rng.random((400, 1)) ** 3 / 2, axis=1)
    pivots = choose_pivots(codes, 30)
    regions, pivot_distances = nearest_pivots(codes, pivots).values()
    assignments = zip(
        range(len(codes)), map(bytes, codes), regions.tolist(), pivot_distances.tolist()
    )
    codes_df = spark.createDataFrame(
        assignments, "query int, code binary, region int, reach int"
    )
    probes_df, probe_counts = RegionStats(pivots, codes_df).visits(codes_df, radius)
    probes = {(row.query, row.region) for row in probes_df.collect()}
    query_ids, match_ids = np.nonzero(hamming(codes[:, None], codes) <= radius)
    assert (
        probes >= set(zip(query_ids, regions[match_ids]))
        and len(probes) == probe_counts.sum() < 400 * 30
    )


def test_duplicate_vectors_are_pruned_to_smallest_ids_before_reranking(spark):
    ids = np.repeat(np.arange(100), 2)
    assert ids[_prune_duplicate_vectors(ids, np.ones((200, 3)), 3)].tolist() == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    rows = [(vec_id, [1.0, float(vec_id % 3 == 0)]) for vec_id in range(900)]
    rows += [rows[1]] * 40 + [(900, [2.0, 2.0])]
    query_rows = [*rows[:3], rows[500], rows[-1]]
    result_df = MultiIndex(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, query_rows)
    )
    assert_rows_equal(
        result_df, plain.find_nearest_neighbours(rows, query_rows, 10), 1e-15
    )


@pytest.mark.parametrize("n_distinct", [1, 3000])
def test_sample_selects_lowest_hashes_even_with_all_duplicate_rows(spark, n_distinct):
    vectors_df = spark.range(3000).selectExpr(
        f"id % {n_distinct} AS vec_id", "array(1F) AS embedding"
    )
    expected = vectors_df.orderBy(F.xxhash64(F.lit(5), "vec_id", "embedding")).take(20)
    assert _sample_by_hash(vectors_df, 3000, 20, seed=5)["vec_id"].to_pylist() == [
        row.vec_id for row in expected
    ]


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (3, [0.0, -1.0]),
        (-2, [0.0, 1.0]),
    ]
    valid_rows += [(9, [2.0**120, 0.0]), (8, [2.0**-140, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1.0, 1.0])]
    )
    assert_rows_equal(
        MultiIndex(vectors_df).search(vectors_df),
        plain.find_nearest_neighbours(valid_rows, valid_rows, 10),
        1e-15,
    )


def test_empty_or_single_vector_input_returns_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0])])
    index = MultiIndex(vectors_df)
    assert (
        index.search(vectors_df).collect()
        == index.search(vectors_df.limit(0)).collect()
        == []
    )
    assert all(
        index.measure_recall(df).isEmpty() for df in (vectors_df, vectors_df.limit(0))
    )
    empty_index = MultiIndex(vectors_df.limit(0))
    assert (
        empty_index.search(vectors_df).collect()
        == empty_index.measure_recall(vectors_df).collect()
        == []
    )


def test_job_reaches_90_percent_recall_with_exact_distances(spark, sample_dir):
    table = pq.read_table(sample_dir / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    rows = list(vectors.items())
    expected = plain.find_nearest_neighbours(
        rows, [row for row in rows if row[0] % 100 == 0], 10
    )
    actual = queries.find_nearest_embeddings(spark, sample_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    assert recall(actual, expected) >= 0.9
    for row in actual:
        assert math.isclose(
            row.score, math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
