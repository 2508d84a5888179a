"""Pipeline that converts raw documents to token ids in training order.

Each stage reads the output of the previous stage. Results are materialized as Parquet on shared
storage and read back, so no stage is recomputed. The mixing stage adds the training order to the
document columns as ``step``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.files import escape_glob
from framevec.llm import bpe, recipe
from framevec.llm.jaccard import drop_near_duplicates
from framevec.llm.quality import QualityModel
from framevec.llm.secret_scan import scan_secrets
from framevec.llm.tables import read_documents, read_labels
from framevec.operators.skew import repartition_if_few_files
from framevec.session import build_session, new_scratch_path

# Input columns of every stage, all nullable. Stages drop any extra columns they do not use.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_few_files(docs.select(*DOCUMENT_COLUMNS))


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or forest model, fitted on ``sf_dir``'s labels.

    Null and empty texts are dropped as too short. Long texts are not penalized, and identical texts
    get the same result. Empty input returns an empty DataFrame.
    """
    docs = _select_documents(docs)
    model = QualityModel.fit(docs, read_labels(spark, sf_dir))
    return model.judge(docs).where("kept").select(*DOCUMENT_COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by 80% Jaccard similarity of five-word shingles, keeping each cluster's min id.

    Duplicate rows are kept once. Null and empty texts never match other documents. Texts are
    compared without truncation. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(
        _select_documents(docs), shingle_words=5, similarity=0.8
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows without secrets are unchanged.

    This includes null texts, empty texts and duplicate rows. Texts are scanned without truncation.
    Empty input returns an empty DataFrame.
    """
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted_text")).otherwise(
        F.col("n_chars")
    )
    redacted = {"text": F.col("redacted_text"), "n_chars": n_chars}
    return (
        scan_secrets(_select_documents(docs))
        .withColumns(redacted)
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, one row each time the mix samples them (at most twice).

    A null source is a separate group, duplicate rows count as separate documents, and texts with
    no words are dropped. Texts are not truncated. Empty input returns an empty DataFrame.
    """
    mix = recipe.build_curriculum(docs.select(*DOCUMENT_COLUMNS))
    return mix.training_order().select(*DOCUMENT_COLUMNS, "step")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and a flag for whether they decode back to the text, preserving ``step``.

    Null and empty texts have no tokens, and texts are not truncated. Duplicate rows are kept, and
    empty input returns an empty DataFrame. ``step`` is null if the input was not mixed.
    """
    step = (
        F.col("step")
        if ("step", "bigint") in docs.dtypes
        else F.lit(None).cast("bigint")
    )
    docs_with_step = docs.select(*DOCUMENT_COLUMNS, step.alias("step"))
    encoded = bpe.encode(docs_with_step, recipe.vocabulary(), round_trip=True)
    round_trips = F.expr("decoded_text = coalesce(text, '') AS round_trips")
    return encoded.select(
        *DOCUMENT_COLUMNS, "step", "token_ids", "n_tokens", round_trips
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("ngram_jaccard_join", drop_copies),
    ("secret_scans", redact_secrets),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input returns an empty DataFrame."""
    return run_with_stage_outputs(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_with_stage_outputs(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like :func:`run`, but write each stage to a new ``output_dir/<stage name>`` directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a shared folder for the result of each stage")
    arguments = parser.parse_args()
    run_with_stage_outputs(build_session(), arguments.data_dir, arguments.output)
