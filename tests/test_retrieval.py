"""Index and model tests on synthetic vectors, including many duplicates and near-duplicates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framevec.batches import to_list_array
from framevec.plans import learning
from framevec.retrieval import codebooks
from framevec.retrieval.cells import N_TRIALS, IvfIndex
from framevec.retrieval.classifier import LinearClassifier
from framevec.retrieval.codebooks import Codebooks
from framevec.retrieval.neighbours import find_approximate_neighbours
from framevec.retrieval.projection import Projection
from framevec.retrieval.search import TopKSpec
from framevec.retrieval.vector_set import VectorSet
from tests.support.builders import table
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.quality import assert_trained_codebooks, check_hits_and_get_precision


def make_video_vectors(spark, points: np.ndarray):
    """Return the points as a DataFrame of video vectors and as a dict keyed by video path."""
    points = points.astype(np.float32)
    paths = [f"{i:05d}.mp4" for i in range(len(points))]
    df = spark.createDataFrame(
        pa.table({"video_path": paths, "vector": to_list_array(points)})
    )
    return df, dict(zip(paths, points.astype(np.float64)))


def generate_points(distribution: str, count: int = 3000, dim: int = 16) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(count, dim))
    points = rng.normal(size=(40, dim))[rng.integers(40, size=count)] + 0.4 * noise
    if distribution == "a third equal":
        points[::3] = points[0]
    if distribution == "a third nearly equal":
        points[::3] = points[0] + 1e-4 * noise[::3]
    return noise if distribution == "shapeless" else points


DISTRIBUTIONS = ["clustered", "shapeless", "a third equal", "a third nearly equal"]


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_approximate_neighbours_have_high_precision_across_distributions(spark, shape):
    df, vectors = make_video_vectors(spark, generate_points(shape))
    hits = collect_rows(find_approximate_neighbours(df, "video_path", "vector", k=5))
    assert check_hits_and_get_precision(hits, vectors, vectors, 5) >= 0.9


@pytest.mark.parametrize("count", [1, 2, 6])
def test_small_input_returns_all_other_rows_as_neighbours(spark, count):
    df, vectors = make_video_vectors(
        spark, np.array([[1, 0], [-1, 0], [0, 1], [0, -1], [2, 0], [1, 1]])[:count]
    )
    hits = collect_rows(find_approximate_neighbours(df, "video_path", "vector", k=5))
    assert check_hits_and_get_precision(hits, vectors, vectors, 5) == 1


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_saved_index_handles_out_of_distribution_queries(spark, database, shape):
    df, vectors = make_video_vectors(spark, generate_points(shape))
    learning.build_index(database, df, "vector")
    queries = dict(
        enumerate(np.random.default_rng(2).normal(size=(60, 16)).astype("f4").tolist())
    )
    requests = [{"search_id": i, "query_vector": query} for i, query in queries.items()]
    top_k = TopKSpec("vector", ["video_path"])
    hits = collect_rows(
        learning.search_index(
            database, table(spark, "search_requests", requests), top_k
        )
    )
    assert check_hits_and_get_precision(hits, queries, vectors, 10) >= 0.9
    cells = database.read(learning.INDEX_CELLS).collect()
    assert cells[0].n_probes < 0.6 * len(cells)
    assert database.read(learning.INDEX_ROWS).count() == len(vectors)


def test_fraction_of_pairs_scored_decreases_with_row_count(spark):
    scored_fractions = []
    for count in (1000, 16_000):
        df, vectors = make_video_vectors(spark, generate_points("clustered", count))
        index, sample = IvfIndex.fit(VectorSet(df, "vector"))
        index = index.calibrated("vector", sample[:N_TRIALS], k=10, recall=0.95)
        cell_sizes = np.array([cell.n_rows for cell in index.cells.collect()])
        assert cell_sizes.sum() == index.regions.n_rows.sum() == count
        scored_fractions.append(index.n_probes * (cell_sizes @ cell_sizes) / count**2)

        queries = dict(
            enumerate(vector.tolist() for vector in list(vectors.values())[:50])
        )
        requests = [
            {"search_id": i, "query_vector": query} for i, query in queries.items()
        ]
        top_k = TopKSpec("vector", ["video_path"])
        hits = collect_rows(
            index.search(table(spark, "search_requests", requests), top_k)
        )
        assert check_hits_and_get_precision(hits, queries, vectors, 10) >= 0.9
    assert scored_fractions[1] < 0.7 * scored_fractions[0]


@pytest.mark.parametrize("n_distinct", [1, 5, 16, 40])
def test_rare_vectors_missing_from_sample_still_get_centroids(
    spark, database, monkeypatch, n_distinct
):
    monkeypatch.setattr(codebooks, "SAMPLE_PER_CODEWORD", 4)
    points = np.zeros((2000, 4))
    points[1:n_distinct] = generate_points("shapeless", n_distinct - 1, 4)
    clustered_df = learning.cluster_vectors(
        database, make_video_vectors(spark, points)[0], "vector", n_cells=16
    )
    encoded_df = clustered_df.select(
        "vector", F.array("cell_no"), "centre", "sq_distance"
    )
    assert_trained_codebooks(collect_rows(encoded_df), size=16, most_gain=0.005)


def test_saved_codebooks_reproduce_stored_four_byte_codes(spark, database):
    df, _ = make_video_vectors(spark, generate_points("clustered", 500))
    learning.quantize_vectors(database, df, "vector", n_blocks=8, n_codewords=16)
    model = Codebooks.from_rows(database.read(learning.PRODUCT_CODEBOOKS.name))
    stored_rows = collect_rows(database.read(learning.QUANTIZED_ROWS))
    assert_rows_equal(model.encode(df, "vector"), stored_rows)
    assert {len(packed_codes) for _, packed_codes, _ in stored_rows} == {4}


def test_saved_projection_reproduces_stored_coordinates_with_large_offset(
    spark, database
):
    df, _ = make_video_vectors(
        spark, generate_points("shapeless", 500, 4) * [1, 9, 0, 3] + 1e6
    )
    stored_df = learning.reduce_dimensions(database, df, "vector", share=0.5)
    model = Projection.from_rows(database.read(learning.PROJECTION.name))
    assert_rows_equal(model.apply(df, "vector"), collect_rows(stored_df))
    assert np.abs(model.directions) == pytest.approx(np.eye(4)[[1, 3]], abs=0.05)


class TestClassifier:
    @staticmethod
    def labels(spark, categories, held_out):
        rows = [
            (f"{i:05d}.mp4", str(label), bool(held_out[i]))
            for i, label in enumerate(categories)
        ]
        return table(spark, "video_labels", rows)

    def test_outperforms_nearest_centroid_without_label_leakage(self, spark, database):
        categories = np.arange(1200) % 3
        held_out = np.arange(1200) >= 900
        points = (
            generate_points("shapeless", 1200, 3) * [0.3, 0.3, 8]
            + np.eye(3)[categories]
        )
        df, _ = make_video_vectors(spark, points)
        predictions = collect_rows(
            learning.train_and_classify(
                database, df, self.labels(spark, categories, held_out), "vector"
            )
        )
        is_correct = [
            int(label) == categories[int(path[:5])]
            for path, split, label in predictions
            if split == "test"
        ]
        centroids = np.array(
            [points[:900][categories[:900] == label].mean(axis=0) for label in range(3)]
        )
        baseline_predictions = np.linalg.norm(
            points[900:, None] - centroids, axis=2
        ).argmin(axis=1)
        assert np.mean(is_correct) > max(
            0.85, np.mean(baseline_predictions == categories[900:])
        )
        report_df = database.read(learning.CLASSIFIER_REPORT.name).where(
            "used_for = 'test'"
        )
        assert_rows_equal(report_df, [("test", 300, float(np.mean(is_correct)))])

        model = LinearClassifier.from_rows(database.read(learning.CLASSIFIER.name))
        assert_rows_equal(
            model.predict(df, "vector"),
            [(path, label) for path, _, label in predictions],
        )
        corrupted_labels_df = self.labels(
            spark, np.where(held_out, 7, categories), held_out
        )
        assert_rows_equal(
            learning.train_and_classify(database, df, corrupted_labels_df, "vector"),
            predictions,
        )

    def test_predicts_majority_class_for_constant_features(self, spark, database):
        df, _ = make_video_vectors(spark, np.ones((9, 3)))
        labels_df = self.labels(spark, ["a", "b", "b"] * 3, [False] * 9)
        assert {
            row[2]
            for row in collect_rows(
                learning.train_and_classify(database, df, labels_df, "vector")
            )
        } == {"b"}

    def test_predicts_null_without_training_data(self, spark, database):
        df, _ = make_video_vectors(spark, np.ones((2, 3)))
        result_df = learning.train_and_classify(
            database, df, self.labels(spark, ["a"], [True]), "vector"
        )
        assert_rows_equal(
            result_df, [("00000.mp4", "test", None), ("00001.mp4", "none", None)]
        )
