"""Predefined jobs over a corpus directory, each a function of ``(spark, data_dir)``.

Each job applies one operator to a full table from :mod:`framevec.llm.tables`. Large outputs are
reduced to SHA-256 digests, so that runs are easy to compare. A DuckDB ``.sql`` file next to this
module defines the expected result of the job with the same name.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.llm import bpe, recipe
from framevec.llm.jaccard import jaccard_join
from framevec.llm.lexical_search import rank_documents
from framevec.llm.licenses import scan_licenses
from framevec.llm.multi_index import MultiIndex
from framevec.llm.quality import QualityModel
from framevec.llm.secret_scan import scan_secrets
from framevec.llm.sharding import write_shards
from framevec.llm.substrings import remove_repeated_passages
from framevec.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
    read_page_labels,
    read_pages,
    read_texts,
)
from framevec.llm.urls import filter_urls, label_by_words
from framevec.session import new_scratch_path

# Phrases whose exact matches are counted and located in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def get_expected_sql(name: str) -> str:
    """Return the DuckDB query that a job's result is tested against."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of the token ids and the decoded text."""
    encoded = bpe.encode(
        read_texts(spark, data_dir), recipe.vocabulary(), packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(read_texts(spark, data_dir), shingle_words=4, similarity=0.85)


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word sequence that already occurs earlier in the corpus."""
    deduplicated = remove_repeated_passages(
        read_texts(spark, data_dir), window_words=20
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document's licenses and locate exact matches of ``BASE_PHRASES``."""
    exact_matches = F.filter(
        "notices", lambda x: (x["edits"] == 0) & x["phrase"].isin(*BASE_PHRASES)
    )
    return (
        scan_licenses(read_texts(spark, data_dir))
        .withColumn("base", exact_matches)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(licenses, ',') AS labels",
            "license_score AS score",
        )
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document the training mix uses, and its positions in the run."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    plan = recipe.build_curriculum(docs).plan()
    first, second = (F.get("positions", epoch) for epoch in range(2))
    return plan.select(
        *("doc_id", "size", "source_size", "target", "taken", "source"),
        first.alias("first_position"),
        second.alias("second_position"),
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets, without exposing their values."""

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    pattern_matches = F.filter("secrets", lambda x: x["kind"] != "novel")
    return scan_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("novel").alias("n_novel"),
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    The tree is trained on the ``page_labels`` table if the directory has one, and otherwise on weak
    labels derived from :data:`framevec.llm.recipe.BAD_URL_WORDS`.
    """
    pages = read_pages(spark, data_dir).select("page_id", "url")
    labelled = read_page_labels(spark, data_dir) or label_by_words(
        pages, recipe.BAD_URL_WORDS
    )
    classified = filter_urls(pages, labelled, recipe.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards in the scratch directory, and list the rows of each file."""
    sharded = write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark, "shards")
    )
    return sharded.select(
        *("doc_id", "shard", "n_bytes"),
        sharded.metadataColumn("_metadata")["row_index"].alias("row_index"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the labels and classify every document."""
    texts = read_texts(spark, data_dir)
    classified = QualityModel.fit(texts, read_labels(spark, data_dir)).judge(texts)
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified.select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly_score"
    )


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, to check for contamination."""
    return rank_documents(
        read_texts(spark, data_dir), read_benchmark(spark, data_dir), limit=20
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find ten neighbours for those whose id is a multiple of 100."""
    vectors = read_embeddings(spark, data_dir)
    return MultiIndex(vectors, n_neighbours=10).search(
        vectors.where("vec_id % 100 = 0")
    )
