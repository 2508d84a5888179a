"""Preprocess and encode decoded video frames and still images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framevec.features import PATCHES, POOLER, TOKENS, Feature
from framevec.operators import pixels, timeline
from framevec.operators.pixels import FRAME_KEY
from framevec.plans.frame_tables import store_frame_features, store_packed_grids
from framevec.queries.archive import GRID_MODEL, TOKEN_MODEL, Archive
from framevec.sources.tables import read_table


def _read_source_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_frames")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_requests")


def _read_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return pixels.deduplicate_frames(
        _read_source_frames(spark, data_dir).drop("ts", "shown_for")
    )


def _embed_frames(
    spark: SparkSession, data_dir: str, model: str, feature: Feature
) -> DataFrame:
    archive = Archive(spark, data_dir)
    database = archive.new_database("frame-features")
    return store_frame_features(
        database, _read_source_frames(spark, data_dir), archive.encoder(model), feature
    )


def trim_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames within each request's time window."""
    return timeline.trim(
        _read_source_frames(spark, data_dir), _requests(spark, data_dir)
    )


def resample_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all videos to one frame per second, forward-filling gaps."""
    return timeline.resample(_read_source_frames(spark, data_dir), fps=1.0)


def cap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each requested video to evenly spaced frames, up to the request's limit."""
    return timeline.limit_frames(
        _read_source_frames(spark, data_dir), _requests(spark, data_dir)
    )


def pad_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad all videos for an encoder that takes four frames at a time."""
    return timeline.pad(_read_source_frames(spark, data_dir), factor=4)


def select_clip_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select frames by each request's time window, frame rate, frame limit and padding."""
    return timeline.select_clips(
        _read_source_frames(spark, data_dir), _requests(spark, data_dir)
    )


def resize_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize all images to a short side of six pixels, aligned to whole 2x2 cells."""
    return pixels.resize(
        _read_distinct_images(spark, data_dir), short_side=6, multiple=2
    ).drop("reason")


def patchify_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid encoder's input for each image: grid size and normalised values per cell."""
    return pixels.patchify(_read_distinct_images(spark, data_dir)).drop(
        "height", "width"
    )


def preprocess_square_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the token encoder's input for each image: a normalised square centre crop."""
    return pixels.preprocess_square_inputs(
        _read_distinct_images(spark, data_dir)
    ).select(*FRAME_KEY, "pixel_values")


def frames_to_channels_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each RGB image to the channels-first (CHW) layout that models expect."""
    return pixels.to_channels_first(_read_distinct_images(spark, data_dir))


def embed_frame_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each image at its own resolution, returning one vector per grid cell."""
    return _embed_frames(spark, data_dir, GRID_MODEL, PATCHES)


def pack_encoder_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack variable-size images into 1,024-cell forward passes and return each image's vectors."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("packed")
    return store_packed_grids(
        database, _read_source_frames(spark, data_dir), archive.encoder(), 1024
    )


def embed_frame_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token encoder's hidden state for each token of each image."""
    return _embed_frames(spark, data_dir, TOKEN_MODEL, TOKENS)


def embed_frame_pooler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token encoder's pooler output for each image."""
    return _embed_frames(spark, data_dir, TOKEN_MODEL, POOLER)
