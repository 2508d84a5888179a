"""Approximate k-nearest-neighbour self-join that avoids an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framevec.functions.vectors import is_nonzero_vector
from framevec.retrieval.cells import N_TRIALS, IvfIndex
from framevec.retrieval.matching import find_top_k_members
from framevec.retrieval.search import top_k_per_group
from framevec.retrieval.vector_set import VectorSet
from framevec.session import cut_lineage


def find_approximate_neighbours(
    df: DataFrame, key: str, column: str, k: int, recall: float = 0.97
) -> DataFrame:
    """Return ``k`` approximate neighbours per row: ``neighbour``, ``rank`` and cosine ``score``.

    Rows are assigned to IVF cells, and each row probes only its nearest cells, with the probe count
    calibrated to the target ``recall``. Scores are exact. At most ``k + 1`` identical vectors can
    ever be returned, so further duplicates are not searched. Rows with a zero vector are excluded.
    """
    queries_df = df.select(F.col(key).alias("asker"), F.col(column).alias("vector"))
    vectors = VectorSet(queries_df.where(is_nonzero_vector("vector")), "vector")
    index, sample = IvfIndex.fit(vectors)
    index = index.calibrated("vector", sample[:N_TRIALS], k + 1, recall)

    members_df = limit_duplicate_vectors(index.filed, k + 1)
    probes_df = vectors.rows.join(
        _select_probe_cells(index, vectors.rows, k + 1).hint("merge"), "asker"
    )
    matches_df = find_top_k_members(
        members_df.selectExpr("cell AS `group`", "asker AS member", "vector"),
        probes_df.withColumnRenamed("cell", "group"),
        k + 1,
    )
    ranked_df = top_k_per_group(
        matches_df.where("asker <> member"), ["asker"], ["member"], k
    )
    return ranked_df.select("asker", "rank", "member", "score").toDF(
        key, "rank", "neighbour", "score"
    )


def limit_duplicate_vectors(df: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` rows per distinct ``vector``, preferring the lowest ``asker``.

    Spark applies a window group limit of up to 1,000 on both sides of the shuffle, so each task
    shuffles at most ``limit`` rows per vector, however skewed the data is.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("vector")).orderBy("asker")
    )
    return (
        df.withColumn("copy", duplicate_rank).where(F.col("copy") <= limit).drop("copy")
    )


def _select_probe_cells(index: IvfIndex, queries_df: DataFrame, k: int) -> DataFrame:
    """Return the (``asker``, ``cell``) pairs to probe, chosen from each query's nearest regions."""
    region_probes_df = index.regions.with_probes(queries_df, "vector", k)
    scored_df = find_top_k_members(
        index.cells.selectExpr(
            "region AS `group`", "(cell, n_rows) AS member", "centre AS vector"
        ),
        region_probes_df.select(F.explode("regions").alias("group"), "asker", "vector"),
        index.most_probes(k),
    )
    return cut_lineage(
        index.opened(scored_df.select("asker", "member.*", "score"), "asker", k)
    )
