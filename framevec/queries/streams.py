"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.features import PATCHES, POOLED
from framevec.operators.messages import WRITTEN, filter_by_feature
from framevec.operators.versions import get_current_rows
from framevec.plans.ingest import Ingestion
from framevec.plans.writers import get_latest_receipts
from framevec.queries.archive import Archive, get_declared_collection
from framevec.queries.writing import build_queue_collection
from framevec.streaming import monitors, pooling, writers


def stream_ingest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest videos as they arrive, committing their pooled features per micro-batch."""
    archive = Archive(spark, data_dir)
    ingestion = Ingestion(
        archive.new_database("stream"), archive.encoder(), [POOLED.name]
    )
    writers.ingest_videos(archive.stream("video_files"), ingestion)
    return ingestion.database.read(POOLED.collection_name)


def stream_write_patch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append queued patch messages to the patch collection with exactly-once semantics."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("stream")
    messages = filter_by_feature(archive.stream("feature_messages"), PATCHES)
    writers.append_messages(messages, database, [build_queue_collection(PATCHES)])
    return database.read(PATCHES.collection_name)


def stream_replace_pooled_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each video's rows from pooled messages; ``message_id`` is null for unchanged rows."""
    archive = Archive(spark, data_dir)
    database = archive.writable_copy(POOLED)
    collection = get_declared_collection(database, POOLED)
    writers.upsert_from_messages(
        archive.stream("feature_messages"), database, POOLED, collection
    )
    snapshot = database.snapshot()
    rows = get_current_rows(snapshot.read(collection.name), POOLED.place).drop("id")
    applied = get_latest_receipts(snapshot, collection.name).where(
        F.col("status") == WRITTEN
    )
    return rows.join(applied.select("video_path", "message_id"), "video_path", "left")


def stream_pool_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each frame's mean vector as patch rows arrive or are superseded by reruns."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("stream")
    pooling.pool_arriving_patches(
        archive.stream("stored_patches"), database, archive.dim(PATCHES)
    )
    return database.read(pooling.FRAME_MEANS.name)


def stream_embed_live_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one pooled vector per camera per second, handling late and duplicate frames."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("stream")
    pooling.embed_live_frames(
        archive.stream("source_frames"), database, archive.encoder()
    )
    return database.read(pooling.LIVE_VECTORS.name).drop("ts")


def stream_ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the run log's starts, finishes, frames and errors per ten-minute window and phase."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("stream")
    monitors.track_ingest_progress(archive.stream("run_events"), database)
    return database.read(monitors.INGEST_PROGRESS.name)


def stream_stalled_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag videos whose processing started but did not finish within five minutes."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("stream")
    monitors.flag_stalled_attempts(archive.stream("run_events"), database)
    return database.read(monitors.STALLED_ATTEMPTS.name)
