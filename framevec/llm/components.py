"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.llm.steps import checkpoint_and_cleanup, skew_join


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots are omitted from the result. Nodes may be of any orderable type. The edge count never
    increases, and the number of iterations is logarithmic in the length of the longest path.
    """
    endpoints = F.greatest(*links_df.columns).alias("child"), F.least(
        *links_df.columns
    ).alias("parent")
    edges_df = checkpoint_and_cleanup(
        links_df.select(*endpoints).where("child <> parent").distinct()
    )
    while not _has_converged(edges_df):
        edges_df = checkpoint_and_cleanup(_small_star(_large_star(edges_df)).distinct())
    return edges_df.toDF("node", "root")


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("child", "parent")
    joined_df = skew_join(edges_df, grandparents_df, "parent", "left")
    return joined_df.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    joined_df = skew_join(edges_df, _min_parents(edges_df), "child")
    return joined_df.selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every child has exactly one edge, which then points to its root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("any(is_child) AND count(*) > 1 AS is_inner")
    )
    return nodes_df.where("is_inner").count() == 0
