"""Checkpoint the steps of a long job to shared storage to limit recomputation on executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from framevec.session import cut_lineage, settings

CHECKPOINT_CONF = {
    # A step's shuffle files are no longer needed once its result is on shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and remove its shuffle files from the executors' disks."""
    with settings(df.sparkSession, CHECKPOINT_CONF):
        # A DataFrame captures the cleanup setting when it is created, so create a new one.
        return cut_lineage(df.select("*"))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, with a ``lookup_df`` too large to broadcast.

    Spark splits a hot key across tasks only if both sides come directly from the join's own
    shuffle. The rebalance hint hides any partitioning ``lookup_df`` inherited from an aggregation.
    """
    return df.join(lookup_df.hint("rebalance").hint("merge"), on, how)
