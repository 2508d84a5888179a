"""Brute-force checks of approximate results."""

from __future__ import annotations

import numpy as np
import pytest

from tests.support.plain import group_by


def check_hits_and_get_precision(
    hits: list[tuple], queries: dict, candidates: dict, k: int
) -> float:
    """Validate (query, rank, candidate, score) rows and return their precision at ``k``."""
    keys = [key for key, vector in candidates.items() if np.any(vector)]
    if not keys:
        assert not hits
        return 1.0
    positions = {key: position for position, key in enumerate(keys)}
    vectors = np.array([candidates[key] for key in keys], np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits_by_query = group_by(sorted(hits), lambda hit: hit[0])
    n_relevant = 0
    assert hits_by_query.keys() <= queries.keys()
    for query_id, query in queries.items():
        scores = vectors @ (np.array(query) / np.linalg.norm(query))
        top_scores = np.sort(np.delete(scores, positions.get(query_id, [])))[::-1][:k]
        query_hits = hits_by_query[query_id]
        assert [hit[1] for hit in query_hits] == list(range(1, len(top_scores) + 1))
        assert len({hit[2] for hit in query_hits} - {query_id}) == len(top_scores)
        assert query_hits == sorted(query_hits, key=lambda hit: (-hit[3], hit[2]))
        assert [hit[3] for hit in query_hits] == pytest.approx(
            [scores[positions[hit[2]]] for hit in query_hits]
        )
        n_relevant += sum(hit[3] >= top_scores[-1] - 1e-6 for hit in query_hits)
    return n_relevant / len(hits) if hits else 1.0


def assert_trained_codebooks(encoded: list[tuple], size: int, most_gain: float) -> None:
    """Validate (vector, codes, reconstruction, squared error) rows and check convergence.

    One more k-means iteration must reduce the total error by at most the fraction ``most_gain``.
    """
    if not encoded:
        return
    vectors, codes, reconstructed, errors = map(np.array, zip(*encoded))
    assert errors == pytest.approx(((vectors - reconstructed) ** 2).sum(axis=1))
    assert 0 <= codes.min() and codes.max() < size
    n_subspaces, next_error = codes.shape[1], 0.0
    for points, codewords, labels in zip(
        np.hsplit(vectors, n_subspaces), np.hsplit(reconstructed, n_subspaces), codes.T
    ):

        def min_sq_distances(centroids: list[np.ndarray]) -> np.ndarray:
            return np.min([((points - c) ** 2).sum(axis=1) for c in centroids], axis=0)

        used = np.unique(labels)
        assert len(used) == min(size, len(np.unique(points, axis=0)))
        assert all(
            len(np.unique(codewords[labels == code], axis=0)) == 1 for code in used
        )
        min_errors = min_sq_distances([codewords[labels == code][0] for code in used])
        assert ((points - codewords) ** 2).sum(axis=1) == pytest.approx(min_errors)
        next_error += min_sq_distances(
            [points[labels == code].mean(axis=0) for code in used]
        ).sum()
    assert errors.sum() - next_error <= most_gain * errors.sum()
