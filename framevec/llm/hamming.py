"""Binary hash codes for vectors, and multi-index hash tables for Hamming radius search within a task."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from framevec.llm.words import lengths_to_offsets

SUBSTRING_BITS = 16
ROTATION_ROUNDS = 20


class RotationHasher(NamedTuple):
    """Hashes vectors to binary codes, with one sign bit per hyperplane through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, n_bits: int, seed: int) -> RotationHasher:
        """Fit the hyperplanes by iterative quantisation (Gong and Lazebnik, 2011).

        The principal axes are rotated until the vectors lie close to the vertices of a hypercube,
        where small perturbations flip few bits. Vectors are normalised so that large ones cannot
        dominate the fit.
        """
        centre = np.median(sample, axis=0)
        norms = np.linalg.norm(sample - centre, axis=1, keepdims=True)
        unit_vectors = (sample - centre) / np.where(norms > 0, norms, 1)
        axes = np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, -n_bits:]
        projected = unit_vectors @ axes
        rotation = _nearest_rotation(
            np.random.default_rng(seed).normal(size=(axes.shape[1], n_bits))
        )
        for _ in range(ROTATION_ROUNDS):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(centre, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one row of bit-packed bytes."""
        return np.packbits((vectors - self.centre) @ self.planes > 0, axis=1)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between codes along the last axis."""
    return np.bitwise_count(left.view(np.uint64) ^ right.view(np.uint64)).sum(
        -1, dtype=np.int32
    )


@cache
def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all substring masks with at most ``radius`` bits set."""
    values = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius]


class _SubstringTable:
    """An inverted index from the values of one substring to row indices."""

    def __init__(self, substrings: np.ndarray):
        self._rows = np.argsort(substrings, kind="stable")
        self._sizes = np.bincount(substrings, minlength=1 << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(self._sizes)
        self._filled = np.flatnonzero(self._sizes).astype(np.uint16)

    def probe(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, row index) pairs whose substrings are within ``radius`` bits."""
        if len(_bit_flip_masks(radius)) < len(self._filled):
            buckets = queries[:, None] ^ _bit_flip_masks(radius)
            query_ids, probe_ids = np.nonzero(self._sizes[buckets])
            buckets = buckets[query_ids, probe_ids]
        else:
            query_ids, probe_ids = np.nonzero(
                np.bitwise_count(queries[:, None] ^ self._filled) <= radius
            )
            buckets = self._filled[probe_ids]
        sizes = self._sizes[buckets]
        shifts = np.repeat(
            self._starts[buckets] - lengths_to_offsets(sizes)[:-1], sizes
        )
        return np.repeat(query_ids, sizes), self._rows[shifts + np.arange(len(shifts))]


class SubstringTables:
    """Multi-index hashing with one table per code substring (Norouzi, Punjani and Fleet, 2012)."""

    def __init__(self, codes: np.ndarray):
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        self._tables = [
            _SubstringTable(substrings) for substrings in codes.view(np.uint16).T
        ]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query index, row index) pairs within Hamming distance ``radius``, sorted.

        Let ``radius = n_tables * sub_radius + remainder``. By the pigeonhole principle, a matching
        row differs by at most ``sub_radius`` bits in one of the first ``remainder + 1`` substrings,
        or by fewer in one of the others. Otherwise the total distance would exceed the radius.
        """
        sub_radius, remainder = divmod(radius, len(self._tables))
        pairs = []
        for i, table in enumerate(
            self._tables if sub_radius else self._tables[: remainder + 1]
        ):
            query_ids, rows = table.probe(
                queries.view(np.uint16)[:, i], sub_radius - (i > remainder)
            )
            distances = np.zeros(len(rows), np.int32)
            for query_words, indexed_words in zip(
                queries.view(np.uint64).T, self._words
            ):
                distances += np.bitwise_count(
                    query_words[query_ids] ^ indexed_words[rows]
                )
            in_radius = distances <= radius
            pairs.append(query_ids[in_radius] << 32 | rows[in_radius])
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF
