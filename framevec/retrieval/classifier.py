"""A linear classifier for vectors, trained in three passes regardless of dataset size.

Two passes aggregate the moments for each category and fold. These are sufficient to fit, for every
fold, the nearest-mean classifier and linear discriminants at several shrinkage levels (Friedman,
1989). The last pass cross-validates all of the models at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.batches import to_list_array, to_matrix
from framevec.operators.pooling import mean_vectors
from framevec.retrieval.vector_set import VectorSet, map_vectors

N_FOLDS = 5

# Shrinkage of the covariance towards a scaled identity; 1.0 gives the nearest-mean classifier.
SHRINKAGES = (1.0, 0.3, 0.05, 0.005)

_MAX_SCORES_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class LinearClassifier:
    """Predicts the category with the highest linear score under ``weights`` and ``bias``."""

    categories: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def choose(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the predicted category for each point."""
        chunks = np.array_split(
            points, len(points) * len(self.bias) // _MAX_SCORES_PER_CHUNK + 1
        )
        # Multiply row by row, so that a row's result does not depend on its position in the batch.
        scores = (
            (chunk[:, None] @ self.weights.T)[:, 0] + self.bias for chunk in chunks
        )
        return np.concatenate([chunk_scores.argmax(axis=1) for chunk_scores in scores])

    def predict(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the vectors with the ``predicted`` category, or null if the model is empty."""

        def predict_batch(points: np.ndarray) -> dict:
            names = pa.array(self.categories, pa.string())
            return {
                "predicted": (
                    names.take(self.choose(points)) if self.categories else None
                )
            }

        return map_vectors(rows, column, predict_batch, predicted=pa.string())

    def to_table(self) -> pa.Table:
        names = pa.array(self.categories, pa.string())
        return pa.table(
            {
                "category": names,
                "weights": to_list_array(self.weights),
                "bias": self.bias,
            }
        )

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> LinearClassifier:
        table = model_df.toArrow().sort_by("category")
        return cls(
            table["category"].to_pylist(),
            to_matrix(table["weights"]),
            table["bias"].to_numpy(),
        )


def _fit_discriminants(
    categories: list[str], counts: np.ndarray, sums: np.ndarray, products: np.ndarray
) -> list[LinearClassifier]:
    """Fit one classifier per shrinkage level from the moments of a training set."""
    means = sums / np.maximum(counts, 1)[:, None]
    scatter = products - sums.T @ means
    total_scatter = max(np.trace(scatter), 1e-9 * np.trace(products)) or 1.0
    scaled_identity = np.eye(len(scatter)) * total_scatter / len(scatter)
    models = []
    for shrinkage in SHRINKAGES:
        weights = np.linalg.solve(
            (1 - shrinkage) * scatter + shrinkage * scaled_identity, means.T
        ).T
        weights = np.ascontiguousarray(weights * max(counts.sum(), 1))
        prior = (1 - shrinkage) * np.log(np.maximum(counts, 1))
        bias = np.where(counts > 0, prior - (weights * means).sum(axis=1) / 2, -np.inf)
        models.append(LinearClassifier(categories, weights, bias))
    return models


def _split_by_fold(categories: list[str], batch: pa.RecordBatch, points: np.ndarray):
    """Return the points and their category indices for each fold."""
    labels = pc.index_in(batch["category"], pa.array(categories)).to_numpy()
    folds = batch["fold"].to_numpy()
    return [
        (points[folds == fold_id], labels[folds == fold_id])
        for fold_id in range(N_FOLDS)
    ]


def _outer_products(batch: pa.RecordBatch, points: np.ndarray) -> list[np.ndarray]:
    per_fold = (
        points[batch["fold"].to_numpy() == fold_id] for fold_id in range(N_FOLDS)
    )
    return [fold_points.T @ fold_points for fold_points in per_fold]


def _compute_moments(training: VectorSet) -> tuple[list[str], list[np.ndarray]]:
    """Return the categories and the per-fold moments.

    The moments are each category's count and vector sum, and the sum of outer products.
    """
    keys, dim = ["category", "fold"], training.dim
    means = mean_vectors(
        training.rows,
        keys,
        training.column,
        dim,
        element_type="double",
        n_rows=F.count("*"),
    ).toArrow()
    categories = means["category"].unique().sort()
    indices = (
        means["fold"].to_numpy(),
        pc.index_in(means["category"], categories).to_numpy(),
    )
    counts = np.zeros((N_FOLDS, len(categories)))
    sums = np.zeros((N_FOLDS, len(categories), dim))
    counts[indices] = means["n_rows"].to_numpy()
    sums[indices] = to_matrix(means["mean"]) * counts[indices][:, None]
    products = np.reshape(training.total(_outer_products, "fold"), (N_FOLDS, dim, dim))
    return categories.to_pylist(), [counts, sums, products]


def _evaluate_classifiers(
    final: list[LinearClassifier],
    blind: list[list[LinearClassifier]],
    batch: pa.RecordBatch,
    points: np.ndarray,
) -> np.ndarray:
    """Count correct training predictions, and wins and losses against the nearest-mean baseline.

    Counts are per shrinkage level. Wins and losses are measured with the ``blind`` models, which
    were trained with the example's fold held out.
    """
    counts = np.zeros((3, len(SHRINKAGES)))
    for (fold_points, labels), models in zip(
        _split_by_fold(final[0].categories, batch, points), blind
    ):
        train_correct = np.stack(
            [model.choose(fold_points) == labels for model in final]
        )
        cv_correct = np.stack([model.choose(fold_points) == labels for model in models])
        counts += np.stack(
            [train_correct, cv_correct & ~cv_correct[0], ~cv_correct & cv_correct[0]]
        ).sum(axis=2)
    return counts


def train_classifier(examples: DataFrame, key: str, column: str) -> LinearClassifier:
    """Train a model to predict ``category`` from a vector ``column``, hashing ``key`` into folds.

    The nearest-mean classifier is selected unless a discriminant beats it by two standard errors.
    If no model reaches the training accuracy of the majority-class baseline, that baseline is
    returned instead.
    """
    fold = F.pmod(F.xxhash64(key), F.lit(N_FOLDS)).alias("fold")
    training = VectorSet(examples.select(fold, "category", column), column)
    if not training.count:
        return LinearClassifier([], np.empty((0, 1)), np.empty(0))

    categories, moments = _compute_moments(training)
    final_models = _fit_discriminants(
        categories, *(moment.sum(axis=0) for moment in moments)
    )
    cv_models = [
        _fit_discriminants(
            categories, *(moment.sum(axis=0) - moment[fold_id] for moment in moments)
        )
        for fold_id in range(N_FOLDS)
    ]

    n_correct, wins, losses = training.total(
        partial(_evaluate_classifiers, final_models, cv_models), "fold", "category"
    )
    category_counts = moments[0].sum(axis=0)
    eligible = np.flatnonzero(n_correct >= category_counts.max())
    if not len(eligible):
        return LinearClassifier(
            categories, np.zeros_like(final_models[0].weights), category_counts
        )
    gains = np.where(wins - losses > 2 * np.sqrt(wins + losses), wins - losses, 0)
    return final_models[eligible[gains[eligible].argmax()]]
