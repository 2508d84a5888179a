"""Serve clip requests for a time window of a video, from its source file or stored embeddings.

A request has ``request_id``, ``video_path``, ``start_time``, ``end_time``, ``fps``, ``short_side``,
``size_divisible`` and ``precise_time``, plus ``max_frames`` and ``temporal_factor`` when
``fit_length`` is used. A null setting leaves that property unchanged. Frames are always selected by
exact timestamp, regardless of ``precise_time``. Requests may be heavily skewed toward one video.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.encoders import Encoder
from framevec.features import PATCHES
from framevec.functions.geometry import target_size_error, target_size
from framevec.functions.timing import DEFAULT_MAX_FRAMES, trim_window
from framevec.operators.encode import (
    NO_CELLS_REASON,
    encode_frames,
    encode_pooled_vectors,
)
from framevec.operators.pooling import mean_vectors
from framevec.operators.skew import LookupTable, salted_join, spread
from framevec.sources.decode import (
    decode_cuts,
    build_cut,
    nominal_timestamp,
    explode_repeats,
)
from framevec.sources.decoders import Decoder
from framevec.sources.probe import probe

REQUESTS_PER_BUNDLE = 4096
FRAMES_PER_BLOCK = 64

_LENGTH_SETTINGS = ("max_frames", "temporal_factor")
_POSITIVE_SETTINGS = ("fps", "short_side", "size_divisible", *_LENGTH_SETTINGS)
_SETTINGS = ("start_time", "end_time", *_POSITIVE_SETTINGS)
_NOT_POSITIVE_REASON = "a setting is not positive"


def _join_video_headers(
    requests: DataFrame, video_metadata: DataFrame, *columns: Column | str
) -> DataFrame:
    return LookupTable(
        video_metadata.select("video_path", *columns), ["video_path"]
    ).join(requests, "left")


def resolve_windows(requests: DataFrame, video_metadata: DataFrame) -> DataFrame:
    """Compute each request's effective start and duration; ``status`` is ok, empty or no_source."""
    with_headers = _join_video_headers(
        requests, video_metadata, "duration", F.col("start_time").alias("stream_start")
    )
    window = trim_window(
        *map(F.col, ("stream_start", "duration", "start_time", "end_time"))
    )
    has_source = F.col("duration").isNotNull()
    status = (
        F.when(~has_source, "no_source")
        .when(window.playable > 0, "ok")
        .otherwise("empty")
    )
    return with_headers.select(
        "request_id",
        status.alias("status"),
        F.when(has_source, window.start).alias("clip_start"),
        F.when(has_source, window.duration).alias("clip_duration"),
        F.when(has_source, window.playable).alias("playable_seconds"),
    )


def resolve_sizes(requests: DataFrame, video_metadata: DataFrame) -> DataFrame:
    """Compute each request's output size; ``status`` is ok, zero_size, bad_request or no_source."""
    source_height = F.col("height")
    source_width = F.col("width")
    height, width = target_size(
        source_height, source_width, F.col("short_side"), F.col("size_divisible")
    )
    error_status = F.when(source_height.isNull(), "no_source").when(
        F.least("short_side", "size_divisible") < 1, "bad_request"
    )
    size_status = F.when((height == 0) | (width == 0), "zero_size").otherwise("ok")
    is_valid = error_status.isNull()
    return _join_video_headers(requests, video_metadata, "height", "width").select(
        "request_id",
        F.coalesce(error_status, size_status).alias("status"),
        F.when(is_valid, width).alias("new_width"),
        F.when(is_valid, height).alias("new_height"),
        F.when(is_valid, (height != source_height) | (width != source_width)).alias(
            "needs_resize"
        ),
    )


def _build_cut_spec(request: Column) -> Column:
    """Build the cut spec for a request from its video's probed metadata columns."""
    window = trim_window(
        F.col("start_time"),
        F.col("duration"),
        request["start_time"],
        request["end_time"],
    )
    fps = request["fps"]
    short_side = request["short_side"]
    size_divisor = request["size_divisible"]
    height, width = target_size(
        F.col("height"), F.col("width"), short_side, size_divisor
    )
    span = window.stop - window.start
    rejection_reason = (
        F.when(
            F.least(*(request[name] for name in _POSITIVE_SETTINGS)) <= 0,
            _NOT_POSITIVE_REASON,
        )
        .when(span <= 0, "the window is empty")
        .otherwise(target_size_error(height, width))
    )
    return build_cut(
        request_id=request["request_id"],
        start=window.start,
        stop=window.stop,
        origin=window.start,
        span=span,
        fps=fps,
        height=height,
        width=width,
        max_frames=request["max_frames"],
        temporal_factor=request["temporal_factor"],
        refusal=rejection_reason,
    )


def _decode_requests(
    requests: DataFrame,
    files: DataFrame,
    decoder: Decoder | None,
    *,
    planar: bool = False,
    fit_length: bool = False,
) -> DataFrame:
    """Decode requests in bundles, so that a file is opened once per bundle instead of per request.

    Each file's requests are hashed into enough bundles to keep the bundle size bounded. A bundle's
    task only determines which frames are needed; decoding a hot file is distributed across many
    tasks. The only notes in the result are failure notes for rejected requests.
    """
    if fit_length:
        requests = requests.fillna({"max_frames": DEFAULT_MAX_FRAMES})
    else:
        requests = requests.withColumns(
            dict.fromkeys(_LENGTH_SETTINGS, F.lit(None).cast("int"))
        )
    requests = requests.fillna({"video_path": ""})
    request_counts = LookupTable(
        requests.groupBy("video_path").count(), ["video_path"], highest=F.max("count")
    )
    bundle_key = ["video_path", "bundle"]
    n_bundles_sql = f"ceil(count / {REQUESTS_PER_BUNDLE})"
    bundles = (
        request_counts.join(requests)
        .withColumn("bundle", F.expr(f"pmod(xxhash64(request_id), {n_bundles_sql})"))
        .transform(spread, *bundle_key)
        .groupBy(bundle_key)
        .agg(F.collect_list(F.struct("request_id", *_SETTINGS)).alias("requests"))
    )
    replicated_files = probe(request_counts.join(files), decoder).withColumn(
        "bundle", F.expr(f"explode(sequence(0, {n_bundles_sql} - 1))")
    )
    joined = bundles.join(replicated_files.hint("merge"), bundle_key, "left")
    is_file_missing = F.col("count").isNull()
    joined = joined.withColumns(
        {
            "failed_stage": F.when(is_file_missing, "read").otherwise(
                F.col("failed_stage")
            ),
            "failure": F.when(is_file_missing, "there is no such file").otherwise(
                F.col("failure")
            ),
        }
    )
    frames = decode_cuts(
        joined, F.transform("requests", _build_cut_spec), decoder, planar=planar
    )
    is_empty = F.col("note.n_frames") == 0
    reason = F.coalesce("note.reason", F.when(is_empty, "the window gives no frame"))
    derived_columns = {
        "request_id": F.col("cut.request_id"),
        "n_unpadded": F.least("n_frames", "cut.max_frames"),
        "note": F.col("note").withField("reason", reason),
    }
    return frames.withColumns(derived_columns).where(
        "note IS NULL OR note.reason IS NOT NULL"
    )


def _group_requests_by_frame(frames: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate frames within each bounded request group, listing their requests in ``uses``."""
    request_ref = F.struct("request_id", "n_repeats", *extra_columns)
    return frames.groupBy(
        "group_id", "source_ts", "video_path", "height", "width", "note"
    ).agg(
        F.any_value("pixels").alias("pixels"), F.collect_list(request_ref).alias("uses")
    )


def _clip_position_columns() -> list[Column]:
    """Return the columns that identify an exploded frame's position in its clip."""
    is_padding = F.col("frame_id") >= F.col("n_unpadded")
    frame_id = F.col("frame_id").cast("int")
    return [
        F.col("request_id"),
        frame_id,
        F.col("source_ts"),
        is_padding.alias("is_padding"),
    ]


def load_clips(
    requests: DataFrame,
    files: DataFrame,
    decoder: Decoder | None = None,
    fit_length: bool = False,
) -> DataFrame:
    """Trim, resample, resize and timestamp each request's frames, with channels-first pixels.

    With ``fit_length``, each clip is also uniformly subsampled to ``max_frames`` (default 768) and
    padded to a multiple of ``temporal_factor`` by repeating its last frame. ``is_padding`` flags
    the padding frames. A failed request produces a row with a ``reason`` and no frame.
    """
    frames = explode_repeats(
        _decode_requests(requests, files, decoder, planar=True, fit_length=fit_length)
    )
    frame_columns = nominal_timestamp().alias("ts"), "height", "width", "pixels"
    return frames.select(*_clip_position_columns(), *frame_columns, "note.reason")


def build_model_inputs(
    requests: DataFrame,
    files: DataFrame,
    encoder: Encoder,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Build video-language model inputs, with each frame's patch vectors in ``embeddings``.

    The frames match :func:`load_clips` with ``fit_length``. Repeated frames and overlapping
    requests reuse a single encoding of each frame. A row with a ``reason`` means its request
    failed, and any other rows for that request are incomplete.
    """
    frames = _decode_requests(requests, files, decoder, fit_length=True)
    unique_frames = _group_requests_by_frame(
        frames, "frame_id", "n_unpadded", "height", "width"
    )
    encoded = encode_frames(unique_frames, encoder, [PATCHES.name], whole=True)
    clip_frames = explode_repeats(
        encoded.select(F.inline("uses"), "source_ts", "vectors", "note.reason")
    )
    # All frames in a clip have the same size, so report the too-small error only on the first.
    is_duplicate_error = F.col("reason").eqNullSafe(NO_CELLS_REASON) & (
        F.col("frame_id") > 0
    )
    return clip_frames.where(~is_duplicate_error).select(
        *_clip_position_columns(),
        "height",
        "width",
        F.col("vectors").alias("embeddings"),
        "reason",
    )


def embed_clips(
    requests: DataFrame,
    files: DataFrame,
    encoder: Encoder,
    dim: int,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Compute one mean-pooled embedding per request, sampling at 1 fps and source resolution.

    Overlapping requests share frames, so each frame is encoded once per request group.
    A request is dropped if any of its frames fails to decode or encode.
    """
    null_int = F.lit(None).cast("int")
    normalized_requests = requests.withColumns(
        {"fps": F.lit(1.0), "short_side": null_int, "size_divisible": null_int}
    )
    frames = _decode_requests(normalized_requests, files, decoder).where("note IS NULL")
    vectors = encode_pooled_vectors(
        _group_requests_by_frame(frames, "n_frames"), encoder, "vector", doubles=True
    )
    clips = mean_vectors(
        vectors.select("video_path", F.inline("uses"), "vector"),
        ["request_id", "video_path", "n_frames"],
        "vector",
        dim,
        weight="n_repeats",
        n_encoded=F.sum("n_repeats"),
    )
    return clips.where("n_encoded = n_frames").select(
        "request_id", "video_path", "n_frames", F.col("mean").alias("clip_embeddings")
    )


def fetch_features(requests: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the stored frame embeddings in each request's window, ordered by ``frame_id``.

    ``frames`` has one row per frame, with ``frame_id`` in seconds. Frames are bucketed into blocks,
    and each request joins only the blocks it overlaps. The 16-bit ``frame_id`` limits the arrays to
    32,768 elements.
    """
    max_frame_ids = LookupTable(
        frames.groupBy("video_path").agg(F.max("frame_id").alias("last")),
        ["video_path"],
    )
    windows = max_frame_ids.join(requests, "left").selectExpr(
        "request_id",
        "video_path",
        "greatest(ceil(start_time), 0) AS low",
        "least(ceil(end_time), coalesce(last + 1, 0)) AS high",
    )
    block_range_sql = (
        f"sequence(low div {FRAMES_PER_BLOCK}, (high - 1) div {FRAMES_PER_BLOCK})"
    )
    requested_blocks = windows.withColumn(
        "block", F.explode_outer(F.expr(f"if(low < high, {block_range_sql}, NULL)"))
    )
    blocks = frames.groupBy(
        "video_path", F.expr(f"frame_id div {FRAMES_PER_BLOCK} AS block")
    ).agg(F.collect_list(F.struct("frame_id", "frame_embeddings")).alias("entries"))
    joined = salted_join(
        requested_blocks,
        blocks,
        ["video_path", "block"],
        "left",
        fan_out=FRAMES_PER_BLOCK,
    )
    entries_in_window = F.expr(
        "filter(entries, entry -> entry.frame_id >= low AND entry.frame_id < high)"
    )
    request_entries = joined.groupBy("request_id").agg(
        F.sort_array(F.flatten(F.collect_list(entries_in_window))).alias("entries")
    )
    return request_entries.selectExpr(
        "request_id",
        "size(entries) AS n_frames",
        "entries.frame_id AS frame_ids",
        "entries.frame_embeddings AS vectors",
    )
