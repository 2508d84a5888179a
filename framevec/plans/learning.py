"""Jobs that train a model on a collection and commit it atomically with its output."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from framevec.functions.vectors import is_nonzero_vector
from framevec.retrieval.cells import N_TRIALS, IvfIndex
from framevec.retrieval.classifier import train_classifier
from framevec.retrieval.codebooks import Codebooks
from framevec.retrieval.projection import Projection
from framevec.retrieval.regions import CoarseQuantizer
from framevec.retrieval.search import TopKSpec, filter_valid_searches
from framevec.retrieval.vector_set import VectorSet
from framevec.schema import Table
from framevec.session import cut_lineage
from framevec.sinks.database import Database, Transaction

log = logging.getLogger(__name__)

_CODEBOOK_SCHEMA = "block INT, code INT, codeword ARRAY<FLOAT>"

INDEX_REGIONS = Table(
    "index_regions", "region INT, centre ARRAY<FLOAT>, n_rows BIGINT, n_probes INT"
)
CELL_CENTROIDS = Table("cell_centres", _CODEBOOK_SCHEMA)
PRODUCT_CODEBOOKS = Table("product_codebooks", _CODEBOOK_SCHEMA)
PROJECTION = Table(
    "projection",
    "component INT, variance DOUBLE, direction ARRAY<DOUBLE>, mean ARRAY<DOUBLE>",
)
CLASSIFIER = Table("classifier", "category STRING, weights ARRAY<DOUBLE>, bias DOUBLE")
CLASSIFIER_REPORT = Table(
    "classifier_report", "used_for STRING, n_videos BIGINT, accuracy DOUBLE"
)

# Output tables, whose schemas depend on the columns of each job's input.
INDEX_CELLS = "index_cells"
INDEX_ROWS = "index_rows"
ROWS_BY_CELL = "rows_by_cell"
QUANTIZED_ROWS = "quantized_rows"
REDUCED_ROWS = "reduced_rows"
VIDEO_CATEGORIES = "video_categories"


def _store(transaction: Transaction, table_name: str, rows: DataFrame) -> DataFrame:
    schema_ddl = ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes)
    transaction.create(Table(table_name, schema_ddl))
    transaction.overwrite(table_name, rows)
    return transaction.read(table_name)


def _cluster_by_column(rows: DataFrame, column: str) -> DataFrame:
    """Cluster rows by ``column`` to enable data skipping. Skewed partitions are split."""
    return rows.hint("rebalance", column).sortWithinPartitions(column)


def build_index(
    database: Database, rows: DataFrame, column: str, k: int = 10, recall: float = 0.99
) -> None:
    """Build and save an IVF index over all non-zero vectors, tuned for ``recall`` at ``k``.

    Each calibration query is the sum of three stored vectors. A single stored vector would be too
    easy a query, since adjacent frames of the same video are near-duplicates.
    """
    vectors = VectorSet(rows.where(is_nonzero_vector(column)), column)
    index, sample = IvfIndex.fit(vectors)
    queries = sum(
        np.roll(sample, shift * len(sample) // 3, axis=0)[:N_TRIALS]
        for shift in range(3)
    )
    index = index.calibrated(column, queries[queries.any(axis=1)], k, recall)
    cells = index.cells.withColumn("n_probes", F.lit(index.n_probes))
    with database.transaction() as transaction:
        transaction.put(INDEX_REGIONS, index.regions.to_table())
        _store(transaction, INDEX_CELLS, _cluster_by_column(cells, "region"))
        _store(transaction, INDEX_ROWS, _cluster_by_column(index.filed, "cell"))


def search_index(database: Database, searches: DataFrame, top_k: TopKSpec) -> DataFrame:
    """Run the valid searches against the saved index."""
    snapshot = database.snapshot()
    quantizer = CoarseQuantizer.from_rows(snapshot.read(INDEX_REGIONS.name))
    cells = snapshot.read(INDEX_CELLS)
    (n_probes,) = cells.select("n_probes").first() or [1]
    index = IvfIndex(quantizer, cells, snapshot.read(INDEX_ROWS), n_probes)
    return index.search(
        filter_valid_searches(searches, quantizer.centres.shape[1]), top_k
    )


def cluster_vectors(
    database: Database, rows: DataFrame, column: str, n_cells: int
) -> DataFrame:
    """Train and save k-means centroids, and write the rows clustered by nearest centroid.

    Returns the rows with ``cell_no``, ``centre`` and ``sq_distance``.
    """
    vectors = VectorSet(rows, column)
    model = Codebooks.train(vectors, n_cells)
    assigned = model.assign(vectors.rows, column)
    with database.transaction() as transaction:
        transaction.put(CELL_CENTROIDS, model.to_table())
        stored = _store(
            transaction, ROWS_BY_CELL, _cluster_by_column(assigned, "cell_no")
        )
    return stored.withColumn("centre", model.centre("cell_no"))


def quantize_vectors(
    database: Database, rows: DataFrame, column: str, n_blocks: int, n_codewords: int
) -> DataFrame:
    """Train and save product quantization codebooks, and write packed codes in place of vectors.

    Returns the rows with ``codes``, the reconstructed vector ``rebuilt``, and its ``sq_error``.
    """
    vectors = VectorSet(rows, column)
    model = Codebooks.train(vectors, n_codewords, n_blocks, tolerance=0.008)
    with database.transaction() as transaction:
        transaction.put(PRODUCT_CODEBOOKS, model.to_table())
        stored = _store(transaction, QUANTIZED_ROWS, model.encode(vectors.rows, column))
    return model.decode(stored)


def reduce_dimensions(
    database: Database, rows: DataFrame, column: str, share: float
) -> DataFrame:
    """Fit and save a PCA model, and write the rows projected onto its leading components."""
    vectors = VectorSet(rows, column)
    projection = Projection.fit(vectors, max(1, int(vectors.dim * share)))
    with database.transaction() as transaction:
        transaction.put(PROJECTION, projection.to_table())
        return _store(transaction, REDUCED_ROWS, projection.apply(vectors.rows, column))


def _accuracy_report(splits: Sequence[str]) -> Column:
    def build_split_metrics(split: str) -> Column:
        in_split = F.col("used_for") == split
        is_correct = F.when(
            in_split, F.col("predicted").eqNullSafe(F.col("category")).cast("int")
        )
        return F.struct(
            F.lit(split).alias("used_for"),
            F.count(is_correct).alias("n_videos"),
            F.avg(is_correct).alias("accuracy"),
        )

    return F.to_json(
        F.array(*map(build_split_metrics, splits)), {"ignoreNullFields": "false"}
    ).alias("report")


def train_and_classify(
    database: Database, videos: DataFrame, labels: DataFrame, column: str
) -> DataFrame:
    """Train on the labelled videos that are not held out, and predict a category for every video.

    Saves the model, the predictions, and the accuracy on the train and test splits.
    """
    split = F.expr(
        "CASE WHEN category IS NULL THEN 'none' WHEN held_out THEN 'test' ELSE 'train' END"
    )
    labelled = videos.join(labels, "video_path", "left")
    labelled = cut_lineage(
        labelled.select("video_path", split.alias("used_for"), "category", column)
    )
    model = train_classifier(labelled.where("used_for = 'train'"), "video_path", column)
    metrics = Observation()
    predictions = model.predict(labelled, column).observe(
        metrics, _accuracy_report(["train", "test"])
    )
    with database.transaction() as transaction:
        transaction.put(CLASSIFIER, model.to_table())
        stored = _store(transaction, VIDEO_CATEGORIES, predictions.drop("category"))
        report = json.loads(metrics.get["report"])
        transaction.put(CLASSIFIER_REPORT, pa.Table.from_pylist(report))
    log.info("accuracy of the classifier: %s", report)
    return stored
