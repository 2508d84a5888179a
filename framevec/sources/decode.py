"""Decode videos into rows of frames, with trimming, resampling and scaling pushed down.

Frames are first selected and then decoded; see :mod:`framevec.sources.cuts`. For files in a
directory, the frame selections are shuffled between the two stages, so a long video is decoded in
parallel without shuffling pixel data. Content stored in a table is already loaded by one task,
which copies the selected frames into small excerpts that are then repartitioned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from framevec.batches import map_batches
from framevec.errors import ConfigError
from framevec.functions.geometry import target_size_error, target_size
from framevec.functions.timing import fixed_rate_timestamp, evenly_spaced_timestamp
from framevec.operators.skew import repartition_if_few_files
from framevec.session import shuffle_width, task_slots
from framevec.sources.cuts import (
    CUT_TYPE,
    EXCERPTS_SCHEMA,
    FRAMES_SCHEMA,
    FRAMES_PER_EXCERPT,
    FRAMES_PER_PART,
    PARTS_SCHEMA,
    PICKS_PER_EXCERPT,
    cut_excerpts,
    decode_content,
    decode_excerpts,
    decode_parts,
    pick_parts,
)
from framevec.sources.decoders import AutoDecoder, Decoder
from framevec.sources.probe import has_file_bytes, probe

_MAX_COLOCATED_BYTES = 1 << 20


def build_cut(**fields: Column) -> Column:
    """Build a cut struct from the given fields, defaulting the rest to null."""
    null_col = F.lit(None)
    return F.struct(*(fields.get(field.name, null_col) for field in CUT_TYPE)).cast(
        from_arrow_type(CUT_TYPE)
    )


def decode_cuts(
    probed_df: DataFrame,
    cuts: Column,
    decoder: Decoder | None = None,
    *,
    planar: bool = False,
    frame_limit: int | None = None,
    tasks: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Decode an array of ``cuts`` for each probed video.

    Returns one row per selected frame, plus one status note per cut with its output frame count or
    failure reason. Pixels are interleaved, or channels-first if ``planar``. The work is distributed
    across ``tasks`` partitions. ``decoder`` applies only to files in a directory. With ``in_place``,
    in-table content is decoded without a shuffle, for callers that repartition frames themselves.
    """
    videos = probed_df.select(
        "video_path",
        F.col("file_bytes" if has_file_bytes(probed_df) else "location").alias(
            "source"
        ),
        "height",
        "width",
        "failed_stage",
        "failure",
        cuts.alias("cuts"),
    )
    tasks = tasks or shuffle_width(probed_df.sparkSession)
    if has_file_bytes(probed_df):
        if in_place:
            return map_batches(
                videos, partial(decode_content, frame_limit, planar), FRAMES_SCHEMA
            )
        excerpt_fn = partial(
            cut_excerpts, FRAMES_PER_EXCERPT, PICKS_PER_EXCERPT, frame_limit
        )
        excerpts_df = map_batches(videos, excerpt_fn, EXCERPTS_SCHEMA).repartition(
            tasks
        )
        return map_batches(excerpts_df, partial(decode_excerpts, planar), FRAMES_SCHEMA)
    decoder = decoder or AutoDecoder()
    parts_df = map_batches(
        videos, partial(pick_parts, decoder, frame_limit), PARTS_SCHEMA
    )
    repartitioned_df = parts_df.repartition(
        tasks, "video_path", "cut.request_id", F.get("frame_id", 0)
    )
    return map_batches(
        repartitioned_df, partial(decode_parts, decoder, planar), FRAMES_SCHEMA
    )


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling settings for whole videos. Defaults to one frame per second at source resolution.

    A video with more than ``max_frames`` samples is uniformly subsampled to that count, then padded
    to a multiple of ``temporal_factor`` by repeating the last frame.
    """

    fps: float | None = 1.0
    short_side: int | None = None
    size_divisible: int = 1
    max_frames: int | None = None
    temporal_factor: int = 1

    def __post_init__(self):
        if any(value is not None and not value > 0 for value in vars(self).values()):
            raise ConfigError(f"sampling settings must be positive: {self}")

    def cut(self) -> Column:
        """Build a cut covering the full duration of a probed video."""
        height = F.col("height")
        width = F.col("width")
        size_error = F.lit(None)
        if self.short_side or self.size_divisible != 1:
            short_side = F.lit(self.short_side).cast("int")
            multiple = F.lit(self.size_divisible)
            height, width = target_size(height, width, short_side, multiple)
            size_error = target_size_error(height, width)
        return build_cut(
            stop=F.col("start_time") + F.col("duration") if self.fps else F.lit(None),
            origin=F.col("start_time"),
            span=F.col("duration"),
            fps=F.lit(self.fps),
            height=height,
            width=width,
            max_frames=F.lit(self.max_frames),
            temporal_factor=F.lit(self.temporal_factor),
            refusal=size_error,
        )


def decode_videos(
    videos: DataFrame,
    decoder: Decoder | None = None,
    sampling: SamplingConfig = SamplingConfig(),
    **options,
) -> DataFrame:
    """Probe and decode whole videos. ``options`` are passed to :func:`decode_cuts`."""
    if has_file_bytes(videos):
        videos = repartition_if_few_files(videos, "video_path")
    return decode_cuts(
        probe(videos, decoder), F.array(sampling.cut()), decoder, **options
    )


def sample_videos(
    videos: DataFrame,
    decoder: Decoder | None = None,
    sampling: SamplingConfig = SamplingConfig(),
    *,
    frame_limit: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Sample whole videos for an encoder, and balance the frames across ``tasks`` partitions."""
    tasks = tasks or task_slots(videos.sparkSession)
    options = {"frame_limit": frame_limit, "tasks": tasks, "in_place": True}
    frames = decode_videos(videos, decoder, sampling, **options).select(
        "video_path", "frame_id", "n_repeats", "height", "width", "pixels", "note"
    )
    if not has_file_bytes(videos):
        return frames
    # Co-locate adjacent small frames. Full-size frames are costly enough to distribute individually.
    group_size_expr = (
        f"least({FRAMES_PER_PART}, 1 + {_MAX_COLOCATED_BYTES} div length(pixels))"
    )
    return frames.repartition(
        tasks, "video_path", F.expr(f"frame_id div {group_size_expr}")
    )


def explode_repeats(frames: DataFrame) -> DataFrame:
    """Explode repeated frames into one row per ``frame_id``."""
    frame_ids = F.expr("sequence(frame_id, frame_id + n_repeats - 1)")
    return frames.withColumn("frame_id", F.explode_outer(frame_ids)).drop("n_repeats")


def nominal_timestamp() -> Column:
    """Return the nominal timestamp of a :func:`decode_cuts` frame after repeats are exploded."""
    origin = F.col("cut.origin")
    frame_id = F.col("frame_id") + F.col("n_thinned")
    return F.coalesce(
        fixed_rate_timestamp(origin, frame_id, F.col("cut.fps")),
        evenly_spaced_timestamp(origin, F.col("cut.span"), frame_id, F.col("n_frames")),
    )
