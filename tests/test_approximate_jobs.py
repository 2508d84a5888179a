"""Test the built-in approximate and ML jobs against their accuracy guarantees."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from framevec.queries import monitoring, retrieval, stored
from tests.support.compare import collect_rows
from tests.support.plain import group_by, top_folder
from tests.support.quality import assert_trained_codebooks, check_hits_and_get_precision

ARCHIVES = ["sf0.01", "awkward"]


def compute_video_vectors(archive) -> dict[str, np.ndarray]:
    frames = group_by(
        archive.current("stored_frames").values(), lambda row: row.place[0]
    )
    return {
        path: np.mean([row.vector for row in rows], axis=0)
        for path, rows in frames.items()
    }


def test_quantiles_are_observed_durations_within_rank_tolerance(spark, archive):
    attempts = [
        x for x in archive.ok_attempts() if x.seconds is not None and x.seconds >= 0
    ]
    by_phase = group_by(attempts, lambda x: x.phase)
    rows = sorted(
        collect_rows(monitoring.approx_attempt_quantiles(spark, archive.folder))
    )
    assert [row[:2] for row in rows] == [
        (x, percentile) for x in sorted(by_phase) for percentile in (50, 90, 99)
    ]
    for phase, percentile, count, seconds in rows:
        durations = sorted(x.seconds for x in by_phase[phase])
        ranks = range(
            bisect_left(durations, seconds) + 1, bisect_right(durations, seconds) + 1
        )
        assert count == len(durations)
        assert any(
            abs(rank - count * percentile / 100) <= 0.005 * count + 1 for rank in ranks
        )


def test_distinct_counts_are_within_five_percent(spark, archive):
    patches = archive.table("stored_patches")
    by_folder = {
        "/": patches,
        **group_by(patches, lambda row: top_folder(row.video_path)),
    }
    rows = collect_rows(stored.approx_collection_counts(spark, archive.folder))
    assert sorted(row[0] for row in rows) == sorted(by_folder)
    for folder, n_rows, n_videos, n_frames in rows:
        frames = {(row.video_path, row.frame_id) for row in by_folder[folder]}
        assert n_rows == len(by_folder[folder])
        assert n_frames == pytest.approx(len(frames), rel=0.05, abs=2)
        assert n_videos == pytest.approx(
            len({path for path, _ in frames}), rel=0.05, abs=2
        )


def test_indexed_search_precision_is_at_least_90_percent(spark, archive):
    rows = collect_rows(retrieval.search_frames_indexed(spark, archive.folder))
    queries = {search_id: vector for search_id, vector, _ in archive.vector_searches()}
    hits = [
        (search_id, rank, (path, frame_id), score)
        for search_id, rank, path, frame_id, score in rows
    ]
    assert (
        check_hits_and_get_precision(
            hits, queries, archive.stored_vectors("stored_frames"), 10
        )
        >= 0.9
    )


def test_related_videos_are_mostly_the_true_ones(spark, archive):
    vectors = {
        path: vector
        for path, vector in compute_video_vectors(archive).items()
        if vector.any()
    }
    hits = collect_rows(retrieval.related_videos(spark, archive.folder))
    assert check_hits_and_get_precision(hits, vectors, vectors, 5) >= 0.85


def test_index_cells_have_converged(spark, archive):
    vectors = archive.stored_vectors("stored_frames")
    rows = collect_rows(retrieval.train_index_cells(spark, archive.folder))
    assert sorted(row[:2] for row in rows) == sorted(vectors)
    encoded = [(vectors[row[:2]], [row[2]], row[3], row[4]) for row in rows]
    assert_trained_codebooks(encoded, size=16, most_gain=0.005)


def test_product_codes_have_converged(spark, archive):
    vectors = archive.stored_vectors("stored_patches")
    rows = collect_rows(retrieval.train_product_codes(spark, archive.folder))
    assert sorted(row[:4] for row in rows) == sorted(vectors)
    assert all(len(row[4]) == 8 for row in rows)
    assert_trained_codebooks(
        [(vectors[row[:4]], *row[4:]) for row in rows], size=16, most_gain=0.01
    )


def test_the_projection_keeps_what_the_principal_components_keep(spark, archive):
    vectors = archive.stored_vectors("stored_frames")
    rows = collect_rows(retrieval.reduce_vector_width(spark, archive.folder))
    assert sorted(row[:2] for row in rows) == sorted(vectors)
    if not rows:
        return
    points = np.array([vectors[row[:2]] for row in rows])
    centred = points - points.mean(axis=0)
    projected = np.array([row[2] for row in rows])
    top_eigenvalues = np.linalg.svd(centred, compute_uv=False)[:8] ** 2
    assert (projected**2).sum(axis=0) == pytest.approx(top_eigenvalues)
    assert projected.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert [row[3] for row in rows] == pytest.approx(
        (centred**2).sum(1) - (projected**2).sum(1)
    )
    assert len(np.unique(projected, axis=0)) == len(np.unique(points, axis=0))


def test_classifier_is_at_least_as_accurate_as_baselines(spark, archive):
    vectors = compute_video_vectors(archive)
    labels = {
        x.video_path: x for x in archive.table("video_labels") if x.category is not None
    }
    rows = collect_rows(retrieval.classify_videos(spark, archive.folder))
    expected_splits = {
        path: (
            ("test" if labels[path].held_out else "train") if path in labels else "none"
        )
        for path in vectors
    }
    assert sorted(row[:2] for row in rows) == sorted(expected_splits.items())

    by_split = group_by(rows, lambda row: row[1])
    n_correct = {
        split: sum(x == labels[path].category for path, _, x in by_split[split])
        for split in ("train", "test")
    }
    by_category = group_by(
        (row[0] for row in by_split["train"]), lambda path: labels[path].category
    )
    assert {row[2] for row in rows} <= (set(by_category) or {None})
    assert n_correct["train"] >= max(map(len, by_category.values()), default=0)
    if len(by_split["test"]) >= 200:
        centroids = {
            name: np.mean([vectors[x] for x in paths], axis=0)
            for name, paths in by_category.items()
        }
        nearest_centroid_outcomes = Counter(
            min(
                centroids,
                key=lambda name: np.linalg.norm(centroids[name] - vectors[path]),
            )
            == labels[path].category
            for path, _, _ in by_split["test"]
        )
        assert n_correct["test"] >= nearest_centroid_outcomes[True]
