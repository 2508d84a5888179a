"""k-means codebooks over whole vectors (index cells) or vector blocks (product quantization).

Codebooks are seeded on a bounded sample with k-means++ (Arthur and Vassilvitskii, 2007). Lloyd's
iterations then run as Spark jobs over all rows, for all blocks at once, until convergence.
Product quantization follows Jegou, Douze and Schmid (2011).
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.batches import (
    VECTOR_TYPE,
    Batches,
    group_indices_by_label,
    extend_batch,
    extend_schema,
    map_batches,
    to_binary,
    to_bytes,
    to_list_array,
    to_matrix,
)
from framevec.errors import ConfigError
from framevec.retrieval.search import top_k_per_group
from framevec.retrieval.vector_set import VectorSet, map_vectors

SAMPLE_PER_CODEWORD = 512
MAX_SAMPLE_VALUES = 1 << 25
MAX_ITERATIONS = 200

_OUTLIERS_SCHEMA = pa.schema(
    {"block": pa.int32(), "score": pa.float64(), "point": VECTOR_TYPE}
)


def sums_by_label(
    points: np.ndarray, labels: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and the vector sum of the points for each label."""
    width = points.shape[1]
    bin_indices = labels[:, None] * width + np.arange(width)
    sums = np.bincount(bin_indices.ravel(), points.ravel(), n_labels * width)
    return np.bincount(labels, minlength=n_labels), sums.reshape(n_labels, width)


def _assign_codewords(
    points: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest codeword and the squared distance to it."""
    mean = words.mean(axis=0)
    centred = words - mean
    scores = (points - mean) @ centred.T
    scores -= (centred * centred).sum(axis=1) / 2
    codes = scores.argmax(axis=1)
    residuals = points - words[codes]
    return codes, np.einsum("ij,ij->i", residuals, residuals)


def _compute_centroids(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the means of the non-empty clusters, rounded to float32 precision."""
    non_empty = counts > 0
    return (
        (sums[non_empty] / counts[non_empty, None])
        .astype(np.float32)
        .astype(np.float64)
    )


def _fit_sample(points: np.ndarray, size: int, tolerance: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    codewords = [points[0]]
    distances = np.full(len(points), np.inf)
    while len(codewords) < size:
        distances = np.minimum(distances, ((points - codewords[-1]) ** 2).sum(axis=1))
        if not distances.any():
            break
        codewords.append(points[rng.choice(len(points), p=distances / distances.sum())])
    codewords, error = np.array(codewords), np.inf
    for _ in range(MAX_ITERATIONS):
        codes, distances = _assign_codewords(points, codewords)
        if distances.sum() >= error * (1 - tolerance / 8):
            break
        codewords = _compute_centroids(*sums_by_label(points, codes, len(codewords)))
        error = distances.sum()
    return codewords


@dataclass(frozen=True)
class Codebooks:
    """Holds one ``[codewords, block width]`` array for each consecutive block of a vector."""

    books: list[np.ndarray]

    def _blocks(self, vectors: np.ndarray):
        for points, codewords in zip(np.hsplit(vectors, len(self.books)), self.books):
            yield points, codewords, *_assign_codewords(points, codewords)

    def _statistics(
        self, batch: pa.RecordBatch, vectors: np.ndarray
    ) -> list[np.ndarray]:
        return [
            statistic
            for points, codewords, codes, distances in self._blocks(vectors)
            for statistic in (
                *sums_by_label(points, codes, len(codewords)),
                distances.sum(),
            )
        ]

    @property
    def _shifts(self) -> np.ndarray:
        """The bit positions of one code, most significant first."""
        max_size = max(map(len, self.books), default=1)
        return np.arange(max(max_size - 1, 1).bit_length())[::-1]

    def assign(self, rows: DataFrame, column: str) -> DataFrame:
        """Add the nearest centroid's ``cell_no`` and ``sq_distance``. Assumes a single codebook."""

        def find_nearest(vectors: np.ndarray) -> dict:
            return dict(
                zip(
                    ("cell_no", "sq_distance"),
                    _assign_codewords(vectors, self.books[0]),
                )
            )

        output_types = {"cell_no": pa.int32(), "sq_distance": pa.float64()}
        return map_vectors(rows, column, find_nearest, keep_vector=True, **output_types)

    def centre(self, cell_no: str) -> Column:
        """Look up the centroid indexed by the ``cell_no`` column. Assumes a single codebook."""
        # Serialize to JSON to send the centroids to Spark in one call instead of one per value.
        centroids_json = json.dumps(
            [codeword.tolist() for codewords in self.books for codeword in codewords]
        )
        return F.get(
            F.from_json(F.lit(centroids_json), "array<array<double>>"), cell_no
        )

    def encode(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the vectors with their ``packed`` codes and quantization error, ``sq_error``."""

        def pack(vectors: np.ndarray) -> dict:
            _, _, codes, distances = zip(*self._blocks(vectors))
            bits = (np.stack(codes, axis=1)[..., None] >> self._shifts & 1).astype(bool)
            packed = np.packbits(bits.reshape(len(vectors), -1), axis=1)
            return {"packed": to_binary(packed), "sq_error": sum(distances)}

        return map_vectors(
            rows, column, pack, packed=pa.binary(), sq_error=pa.float64()
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace ``packed`` with its ``codes`` and the reconstructed vector, ``rebuilt``."""
        schema = extend_schema(
            encoded.drop("packed"), codes=pa.list_(pa.int32()), rebuilt=VECTOR_TYPE
        )

        def unpack(batches: Batches) -> Batches:
            shape = len(self.books), len(self._shifts)
            for batch in batches:
                bits = np.unpackbits(
                    to_bytes(batch["packed"]), axis=1, count=math.prod(shape)
                )
                codes = (bits.reshape(-1, *shape) @ (1 << self._shifts)).astype(
                    np.int32
                )
                decoded = np.hstack(
                    [
                        codebook[block_codes]
                        for codebook, block_codes in zip(self.books, codes.T)
                    ],
                    dtype="f4",
                )
                yield extend_batch(
                    batch,
                    schema,
                    codes=to_list_array(codes),
                    rebuilt=to_list_array(decoded),
                )

        return map_batches(encoded, unpack, schema)

    def _outliers(self, column: str, size: int, batches: Batches) -> Batches:
        for batch in batches:
            blocks = self._blocks(to_matrix(batch[column]))
            for block_id, (points, _, _, distances) in enumerate(blocks):
                _, unique_indices = np.unique(points, axis=0, return_index=True)
                farthest = unique_indices[np.argsort(-distances[unique_indices])[:size]]
                columns = [
                    [block_id] * len(farthest),
                    distances[farthest],
                    points[farthest].tolist(),
                ]
                yield pa.record_batch(columns, schema=_OUTLIERS_SCHEMA)

    def _topped_up(self, vectors: VectorSet, size: int) -> Codebooks:
        """Fill undersized codebooks with the subvectors that have the highest quantization error."""
        find_outliers = partial(self._outliers, vectors.column, size)
        outliers = (
            map_batches(vectors.rows, find_outliers, _OUTLIERS_SCHEMA)
            .where("score > 0")
            .distinct()
        )
        top_outliers = top_k_per_group(outliers, ["block"], ["point"], size)
        codebooks = [list(codewords) for codewords in self.books]
        for outlier in sorted(top_outliers.collect(), key=lambda row: row.rank):
            codebooks[outlier.block].append(outlier.point)
        return Codebooks([np.array(codewords[:size]) for codewords in codebooks])

    def _iterate(self, vectors: VectorSet, size: int) -> tuple[float, bool, Codebooks]:
        """Run one Lloyd iteration.

        Returns the current total squared error, whether the current codebooks are complete (no
        unused or missing codewords), and the updated codebooks.
        """
        totals = vectors.total(self._statistics)
        counts = totals[0::3]
        sums = totals[1::3]
        errors = np.concatenate(totals[2::3])
        is_complete, centroids = True, []
        for block_counts, block_sums, error in zip(counts, sums, errors):
            is_complete &= block_counts.all() and (
                len(block_counts) == size or error == 0
            )
            centroids.append(
                _compute_centroids(
                    block_counts, block_sums.reshape(len(block_counts), -1)
                )
            )
        updated = (
            Codebooks(centroids)
            if is_complete
            else Codebooks(centroids)._topped_up(vectors, size)
        )
        return errors.sum(), is_complete, updated

    def to_table(self) -> pa.Table:
        """Return a table with one ``codeword`` row per ``block`` and ``code``."""
        rows = [
            {"block": block, "code": code, "codeword": codeword.tolist()}
            for block, codewords in enumerate(self.books)
            for code, codeword in enumerate(codewords)
        ]
        schema = pa.schema(
            {"block": pa.int32(), "code": pa.int32(), "codeword": VECTOR_TYPE}
        )
        return pa.Table.from_pylist(rows, schema)

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> Codebooks:
        table = model_df.toArrow().sort_by("code")
        codewords = to_matrix(table["codeword"])
        return cls(
            [
                codewords[indices]
                for indices in group_indices_by_label(table["block"].to_numpy())
            ]
        )

    @classmethod
    def train(
        cls, vectors: VectorSet, size: int, n_blocks: int = 1, tolerance: float = 0.004
    ) -> Codebooks:
        """Learn ``size`` codewords per block, or one per distinct subvector if there are fewer.

        Every returned codeword is in use. Convergence is verified by running one more Lloyd
        iteration, which must reduce the total squared error by at most the fraction ``tolerance``.
        """
        if vectors.dim % n_blocks:
            raise ConfigError(
                f"{vectors.dim} values cannot be split into {n_blocks} equal blocks"
            )
        if not vectors.count:
            return cls([])
        sample_size = min(SAMPLE_PER_CODEWORD * size, MAX_SAMPLE_VALUES // vectors.dim)
        sample = np.hsplit(vectors.sample(sample_size), n_blocks)
        current = cls([_fit_sample(points, size, tolerance) for points in sample])
        previous, previous_error = None, np.inf
        for _ in range(MAX_ITERATIONS):
            error, is_complete, updated = current._iterate(vectors, size)
            if previous and previous_error - error <= tolerance * previous_error:
                return previous
            previous = current if is_complete else None
            previous_error = error
            current = updated
        raise RuntimeError(f"k-means did not settle within {MAX_ITERATIONS} passes")
