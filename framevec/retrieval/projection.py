"""Principal component analysis (PCA), fitted in a single pass over the vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from framevec.batches import to_list_array, to_matrix
from framevec.errors import ConfigError
from framevec.retrieval.vector_set import VectorSet, map_vectors


@dataclass(frozen=True)
class Projection:
    """A PCA model: the ``mean`` and orthonormal ``directions``, by descending ``variances``."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, vectors: VectorSet, n_components: int) -> Projection:
        """Sum outer products on the executors, then decompose only the small covariance matrix."""
        if not vectors.count:
            return cls(np.zeros(1), np.empty((0, 1)), np.empty(0))
        if not 0 < n_components <= vectors.dim:
            raise ConfigError(f"cannot reduce {vectors.dim} values to {n_components}")
        # Shift by one of the data points to avoid catastrophic cancellation when the mean is large.
        origin = np.array(vectors.rows.select(vectors.column).first()[0])

        def sum_moments(batch: pa.RecordBatch, points: np.ndarray) -> list[np.ndarray]:
            offsets = points - origin
            return [offsets.sum(axis=0), offsets.T @ offsets]

        first_moment, second_moment = (
            total / vectors.count for total in vectors.total(sum_moments)
        )
        covariance = second_moment.reshape(vectors.dim, -1) - np.outer(
            first_moment, first_moment
        )
        variances, directions = np.linalg.eigh(covariance)
        return cls(
            origin + first_moment,
            directions.T[::-1][:n_components].copy(),
            variances[::-1][:n_components].copy(),
        )

    def _project(self, points: np.ndarray) -> dict:
        centred = points - self.mean
        # Multiply row by row, so that a row's result does not depend on its position in the batch.
        reduced = (centred[:, None] @ self.directions.T)[:, 0]
        sq_error = (centred * centred).sum(axis=1) - (reduced * reduced).sum(axis=1)
        return {"reduced": to_list_array(reduced), "sq_error": sq_error.clip(min=0)}

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the vectors with their ``reduced`` form and its reconstruction ``sq_error``."""
        reduced_type = pa.list_(pa.float64())
        return map_vectors(
            df, column, self._project, reduced=reduced_type, sq_error=pa.float64()
        )

    def to_table(self) -> pa.Table:
        return pa.table(
            {
                "component": np.arange(len(self.directions)),
                "variance": self.variances,
                "direction": to_list_array(self.directions),
                "mean": to_list_array(np.tile(self.mean, (len(self.directions), 1))),
            }
        )

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> Projection:
        table = model_df.toArrow().sort_by("component")
        mean = to_matrix(table["mean"][:1]).ravel()
        return cls(mean, to_matrix(table["direction"]), table["variance"].to_numpy())
