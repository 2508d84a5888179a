"""Queries that read, transform, audit and maintain an archive's existing collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.features import PATCHES, POOLED, Feature
from framevec.operators import audit, pooling
from framevec.operators.clips import fetch_features
from framevec.operators.versions import get_current_rows
from framevec.plans import maintenance
from framevec.queries.archive import PHASES, Archive


def preview_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest rows from each of the patch and pooled collections."""
    archive = Archive(spark, data_dir)
    stored = {
        feature.collection_name: archive.stored(feature)
        for feature in (PATCHES, POOLED)
    }
    patches, pooled = (
        maintenance.preview(stored, feature.name) for feature in (PATCHES, POOLED)
    )
    return patches.unionByName(pooled, allowMissingColumns=True)


def read_finished_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patch collection, excluding unfinished videos and rows superseded by reruns."""
    archive = Archive(spark, data_dir)
    events = archive.table("run_events")
    return maintenance.filter_finished_rows(
        archive.stored(PATCHES), PATCHES, events, PHASES[PATCHES]
    )


def mean_pool_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the current patch vectors into one vector per frame."""
    archive = Archive(spark, data_dir)
    return pooling.pool_patches(archive.current(PATCHES), archive.dim(PATCHES))


def pool_video_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool the current frame vectors into one vector per video."""
    archive = Archive(spark, data_dir)
    return pooling.pool_frames(archive.current(POOLED), archive.dim(POOLED))


def assemble_patch_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each frame's patch vectors into a matrix, as downstream models expect."""
    return pooling.assemble_grids(Archive(spark, data_dir).current(PATCHES))


def merge_patch_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool each 2x2 block of patches into a new collection about a quarter of the size."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("blocks")
    return maintenance.store_merged_blocks(
        database, archive.stored(PATCHES), archive.dim(PATCHES)
    )


def segment_video_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one vector per scene, so that long recordings can be browsed and searched by scene."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("scenes")
    return maintenance.store_scenes(
        database, archive.stored(POOLED), archive.dim(POOLED)
    )


def fetch_clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch stored pooled features for each requested time window, without decoding the video."""
    archive = Archive(spark, data_dir)
    return fetch_features(archive.table("load_requests"), archive.current(POOLED))


def compact_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove superseded rows from the patch collection; ``n_dropped`` counts them per patch."""
    database = Archive(spark, data_dir).writable_copy(PATCHES)
    dropped_counts = maintenance.compact(database, PATCHES)
    rows = database.read(PATCHES.collection_name)
    return rows.join(dropped_counts, "id", "left").fillna({"n_dropped": 0})


def purge_removed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows for videos removed from the input folder; return row counts before and after."""
    archive = Archive(spark, data_dir)
    database = archive.writable_copy(PATCHES, POOLED)
    collection_names = [PATCHES.collection_name, POOLED.collection_name]
    maintenance.purge_removed(database, collection_names, archive.table("video_files"))

    def union_before_and_after(feature: Feature) -> DataFrame:
        name = F.lit(feature.collection_name).alias("collection")
        before = archive.stored(feature).select(
            name, "video_path", F.lit(False).alias("is_after")
        )
        after = database.read(feature.collection_name).select(
            name, "video_path", F.lit(True)
        )
        return before.union(after)

    rows = union_before_and_after(PATCHES).union(union_before_and_after(POOLED))
    return rows.groupBy("collection", "video_path").agg(
        F.count_if(~F.col("is_after")).alias("rows_before"),
        F.count_if("is_after").alias("rows_after"),
    )


def backfill_pooled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pooled rows for frames that have only patches, and return the pooled collection."""
    archive = Archive(spark, data_dir)
    database = archive.writable_copy(POOLED)
    first_new_id = maintenance.backfill_pooled(database, archive.stored(PATCHES))
    rows = get_current_rows(database.read(POOLED.collection_name), POOLED.place)
    return rows.withColumn("is_new", F.col("id") >= first_new_id)


def find_missing_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frame ranges where failed inserts left gaps in the patch collection."""
    return audit.missing_patch_runs(Archive(spark, data_dir).stored(PATCHES))


def reconcile_log_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged and stored frame counts per phase and video to detect silent data loss."""
    archive = Archive(spark, data_dir)
    stored_by_phase = {
        phase: archive.stored(feature) for feature, phase in PHASES.items()
    }
    return audit.reconcile_frame_counts(archive.table("run_events"), stored_by_phase)


def approx_collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the patch collection's video and frame counts, per top-level folder and overall."""
    return audit.estimate_coverage(Archive(spark, data_dir).stored(PATCHES))
