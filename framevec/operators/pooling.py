"""Reduce and reshape stored vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.features import POOLED

# Vectors are summed in slices of this many elements, which keeps the generated code compilable.
SLICE_WIDTH = 32


def infer_vector_dim(rows: DataFrame, column: str) -> int | None:
    """The width of a table's vectors, which is the same in all rows; ``None`` if it is empty."""
    first = rows.select(F.array_size(column)).first()
    return first and first[0]


def mean_vectors(
    rows: DataFrame,
    key: Sequence[str],
    column: str,
    dim: int,
    *,
    weight: str | None = None,
    element_type: str = "float",
    **aggregates: Column,
) -> DataFrame:
    """The element-wise ``mean`` of a vector column per ``key``, plus any further ``aggregates``.

    Sums are kept in doubles and combined in each task before the shuffle. Wide vectors are cut
    into slices that are averaged separately and put together again.
    """
    named = [aggregate.alias(name) for name, aggregate in aggregates.items()]

    def slice_mean(vector: str) -> Column:
        scale, total = (
            (f"double({weight}) * ", f"sum({weight})") if weight else ("", "count(*)")
        )
        means = (
            f"sum({scale}get({vector}, {at})) / {total}"
            for at in range(min(dim, SLICE_WIDTH))
        )
        return F.expr(
            f"CAST(array({', '.join(means)}) AS ARRAY<{element_type}>)"
        ).alias("mean")

    if dim <= SLICE_WIDTH:
        return rows.groupBy(*key).agg(slice_mean(column), *named)
    starts = F.sequence(F.lit(1), F.lit(dim), F.lit(SLICE_WIDTH))
    slices = (
        rows.withColumn("_start", F.explode(starts))
        .withColumn("_slice", F.slice(column, "_start", SLICE_WIDTH))
        .groupBy(*key, "_start")
        .agg(slice_mean("_slice"), *named)
    )
    in_order = F.sort_array(F.collect_list(F.struct("_start", "mean")))
    return slices.groupBy(*key).agg(
        F.slice(F.flatten(in_order["mean"]), 1, dim).alias("mean"),
        *(F.any_value(name).alias(name) for name in aggregates),
    )


def pool_patches(patches: DataFrame, dim: int, **aggregates: Column) -> DataFrame:
    """Per frame, ``n_patches`` and their unweighted mean as ``frame_embeddings``."""
    pooled = mean_vectors(
        patches, POOLED.place, "embeddings", dim, n_patches=F.count("*"), **aggregates
    )
    mean = F.col("mean").alias("frame_embeddings")
    return pooled.select(*POOLED.place, "n_patches", *aggregates, mean)


def pool_frames(frames: DataFrame, dim: int, element_type: str = "float") -> DataFrame:
    """Per video, ``n_frames`` and their unweighted mean as ``video_embeddings``."""
    pooled = mean_vectors(
        frames,
        ["video_path"],
        "frame_embeddings",
        dim,
        element_type=element_type,
        n_frames=F.count("*"),
    )
    return pooled.select(
        "video_path", "n_frames", F.col("mean").alias("video_embeddings")
    )


def merge_blocks(patches: DataFrame, dim: int, size: int = 2) -> DataFrame:
    """Average each ``size`` by ``size`` block of neighbouring patches over the cells it has."""
    blocks = {
        "block_row": F.expr(f"int(row_idx div {size:d})"),
        "block_col": F.expr(f"int(col_idx div {size:d})"),
    }
    key = [*POOLED.place, *blocks]
    merged = mean_vectors(
        patches.withColumns(blocks),
        key,
        "embeddings",
        dim,
        n_patches=F.count("*").cast("int"),
    )
    return merged.select(*key, "n_patches", F.col("mean").alias("embeddings"))


def assemble_grids(patches: DataFrame) -> DataFrame:
    """Put the patches of each frame, one per cell, back into a row-major matrix.

    A lost cell is a null entry, counted in ``n_missing``. A group is never larger than one grid.
    """
    frames = patches.groupBy(POOLED.place).agg(
        (F.max("row_idx").cast("int") + 1).alias("grid_rows"),
        (F.max("col_idx").cast("int") + 1).alias("grid_cols"),
        F.sort_array(
            F.collect_list(F.struct("row_idx", "col_idx", "embeddings"))
        ).alias("cells"),
    )
    n_cells = F.col("grid_rows") * F.col("grid_cols")

    def position(index: Column) -> Column:
        cell = F.get("cells", index)
        return F.coalesce(
            cell["row_idx"] * F.col("grid_cols") + cell["col_idx"], F.lit(-1)
        )

    def nulls(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("array<float>"), count)

    def with_gap_before(cell: Column, index: Column) -> Column:
        gap = position(index) - position(index - 1) - 1
        return F.concat(nulls(gap), F.array(cell["embeddings"]))

    n_missing = n_cells - F.size("cells")
    tail = nulls(n_cells - position(F.size("cells") - 1) - 1)
    padded = F.concat(F.flatten(F.transform("cells", with_gap_before)), tail)
    return frames.select(
        *POOLED.place,
        "grid_rows",
        "grid_cols",
        n_missing.alias("n_missing"),
        F.when(n_missing == 0, F.col("cells.embeddings"))
        .otherwise(padded)
        .alias("embeddings"),
    )
