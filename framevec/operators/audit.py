"""Audit stored collections for gaps and lost writes, and estimate their size."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framevec.features import PATCHES, POOLED
from framevec.functions.paths import top_level_folder
from framevec.functions.pictures import CELL_SIDE
from framevec.operators.attempts import summarize_attempt_history

GRAND_TOTAL_KEY = "/"

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14
_FLOAT_BYTES = 4


def missing_patch_runs(patches: DataFrame) -> DataFrame:
    """Find maximal ranges of consecutive frames that are absent or have an incomplete patch grid.

    Patches are first aggregated to one row per frame. The 16-bit ``frame_id`` then limits a video
    to 32,768 rows, so window partitions stay small regardless of the patch count. Absent frames
    are never materialized: each gap is inferred from the complete frames around it.
    """
    frames = (
        patches.select(PATCHES.place)
        .distinct()
        .groupBy("video_path", F.col("frame_id").cast("int").alias("frame_id"))
        .agg(
            F.count("*").alias("n_cells"),
            (F.max("row_idx").cast("bigint") + 1).alias("n_rows"),
            (F.max("col_idx").cast("bigint") + 1).alias("n_cols"),
        )
    )
    video_window = Window.partitionBy("video_path")
    preceding_window = video_window.orderBy("frame_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_complete = F.col("n_cells") == F.col("grid_cells")
    last_complete = F.max(F.when(is_complete, F.col("frame_id"))).over(preceding_window)
    gaps = (
        frames.withColumn(
            "grid_cells",
            F.max("n_rows").over(video_window) * F.max("n_cols").over(video_window),
        )
        .withColumn("first_frame", F.zeroifnull(last_complete + 1))
        .groupBy("video_path", "grid_cells", "first_frame")
        .agg(
            F.max(F.col("frame_id") - is_complete.cast("int")).alias("last_frame"),
            F.count_if(~is_complete).alias("n_present"),
            F.sum(F.when(is_complete, 0).otherwise(F.col("n_cells"))).alias(
                "cells_present"
            ),
        )
    )
    return gaps.where("last_frame >= first_frame").selectExpr(
        "video_path",
        "first_frame",
        "last_frame",
        "last_frame - first_frame + 1 - n_present AS n_absent_frames",
        "(last_frame - first_frame + 1) * grid_cells - cells_present AS n_missing_cells",
    )


def reconcile_frame_counts(
    events: DataFrame, stored_by_phase: Mapping[int, DataFrame]
) -> DataFrame:
    """Compare the frame counts in the run log with those in each phase's collection."""
    phase_dfs = (
        df.select(F.lit(phase).alias("phase"), *POOLED.place)
        for phase, df in stored_by_phase.items()
    )
    stored_counts = (
        reduce(DataFrame.union, phase_dfs)
        .distinct()
        .groupBy("phase", "video_path")
        .count()
    )
    logged_counts = summarize_attempt_history(
        events.where(F.col("phase").isin(*stored_by_phase))
    ).where("is_finished")
    return logged_counts.join(
        stored_counts, ["phase", "video_path"], "full"
    ).selectExpr(
        "phase",
        "video_path",
        "logged_frames",
        "zeroifnull(count) AS frames_in_store",
        """CASE WHEN is_finished IS NULL THEN 'unfinished'
                WHEN logged_frames IS NULL THEN 'unknown'
                WHEN zeroifnull(count) < logged_frames THEN 'short'
                WHEN zeroifnull(count) > logged_frames THEN 'surplus'
                ELSE 'match' END AS verdict""",
    )


def estimate_coverage(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct videos and frames, per top-level folder and overall.

    Each video belongs to exactly one top-level folder, so the totals are sums of the folder counts.
    """

    def approx_distinct(*columns: str):
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    folder_stats = df.groupBy(top_level_folder("video_path").alias("top_folder")).agg(
        F.count("*").alias("n_rows"),
        approx_distinct("video_path").alias("n_videos"),
        approx_distinct(*POOLED.place).alias("n_frames"),
    )
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in folder_stats.columns[1:]
    )
    return folder_stats.unionByName(
        folder_stats.agg(F.lit(GRAND_TOTAL_KEY).alias("top_folder"), *totals)
    )


def forecast_volume(
    video_metadata: DataFrame, dim: int, cell_side: int = CELL_SIDE
) -> DataFrame:
    """Estimate the output size of a 1 fps patch ingestion per top-level folder, from video headers."""
    n_frames = F.expr("greatest(floor(start_time + duration) - floor(start_time), 0)")
    n_cells = F.expr(f"(height div {cell_side:d}) * (width div {cell_side:d})")
    folder_stats = video_metadata.groupBy(
        top_level_folder("video_path").alias("top_folder")
    ).agg(
        F.count("*").alias("n_videos"),
        F.count("duration").alias("n_probeable"),
        F.zeroifnull(F.sum("duration")).alias("seconds"),
        F.sum(n_frames).alias("n_frames"),
        F.zeroifnull(F.sum(n_frames * n_cells)).alias("n_patch_rows"),
    )
    return folder_stats.withColumn(
        "vector_bytes", F.col("n_patch_rows") * (dim * _FLOAT_BYTES)
    )
