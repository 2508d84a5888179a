"""Queries that probe video headers, decode frames and load requested clips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.encoders import EncoderCatalog
from framevec.encoders.colour import MeanColourEncoder
from framevec.features import PRODUCTION_DIM
from framevec.operators import clips
from framevec.operators.audit import forecast_volume
from framevec.operators.encode import register_sql_function
from framevec.plans.frame_tables import store_clips, store_frames, store_model_inputs
from framevec.queries.archive import Archive
from framevec.sources.probe import PROBED_COLUMNS, probe
from framevec.sources.video_tables import build_frame_table


def probe_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each video's duration, resolution and start time from its header only."""
    probed = probe(Archive(spark, data_dir).videos())
    return probed.select(
        "video_path", F.isnull("failure").alias("probeable"), *PROBED_COLUMNS
    )


def estimate_ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frames, patch rows and bytes per top-level folder at the production dimension."""
    return forecast_volume(probe(Archive(spark, data_dir).videos()), PRODUCTION_DIM)


def decode_all_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every frame of every video to a table, channels first, with evenly spaced labels."""
    archive = Archive(spark, data_dir)
    return store_frames(archive.new_database("frames"), archive.videos())


def resolve_trim_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's start and end times against its video's metadata."""
    archive = Archive(spark, data_dir)
    probed = probe(archive.table("video_files"))
    return clips.resolve_windows(archive.table("load_requests"), probed)


def resolve_target_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the output resolution for each request."""
    archive = Archive(spark, data_dir)
    probed = probe(archive.table("video_files"))
    return clips.resolve_sizes(archive.table("load_requests"), probed)


def load_requested_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trimmed, resampled, rescaled and labelled frames for each request."""
    archive = Archive(spark, data_dir)
    requests = archive.table("load_requests")
    files = archive.table("video_files")
    return store_clips(archive.new_database("clips"), requests, files)


def embed_requested_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one embedding per requested time window, directly from the video file."""
    archive = Archive(spark, data_dir)
    requests = archive.table("load_requests")
    files = archive.table("video_files")
    encoder = archive.encoder()
    return clips.embed_clips(requests, files, encoder, encoder.dim)


def build_clip_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, resample, cap, pad, rescale and encode each request for a video-language model."""
    archive = Archive(spark, data_dir)
    requests = archive.table("load_requests")
    files = archive.table("video_files")
    return store_model_inputs(
        archive.new_database("inputs"), requests, files, archive.encoder()
    )


def extract_with_user_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a custom encoder and apply it to each second of every video in one SQL query."""
    encoders = EncoderCatalog()
    encoders.register("mean_colour", MeanColourEncoder())
    register_sql_function(spark, encoders.ready())
    return spark.sql(
        """
        SELECT * FROM extract_features(
            TABLE(SELECT * FROM {frames} WHERE status = 'ok'),
            'mean_colour',
            array('video_embedding', 'video_embedding_pooling'))
        """,
        frames=build_frame_table(Archive(spark, data_dir).videos()),
    )
