"""Readers for the tables of a text corpus, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framevec.files import SharedFolder, escape_glob
from framevec.operators.skew import repartition_if_few_files


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``text``, with enough partitions for expensive per-text processing."""
    return repartition_if_few_files(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` (1 if clean) and ``toxic`` (1 if toxic) for the labelled subset."""
    return _read_table(spark, data_dir, "labels")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return _read_table(spark, data_dir, "pages")


def read_page_labels(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the manual page labels (``url``, ``is_bad``), or return None if the table is missing."""
    has_table = SharedFolder(spark, str(data_dir)).exists("page_labels.parquet")
    return _read_table(spark, data_dir, "page_labels") if has_table else None


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items used for model evaluation: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return _read_table(spark, data_dir, "embeddings")
