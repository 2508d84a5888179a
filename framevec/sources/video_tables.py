"""Expose videos as SQL tables of frames or features without ingestion. Bad files become error rows.

Every step of a feature table's query plan is visible to Spark's optimizer: list, probe, sample,
repartition, and finally decode and encode. Predicates on the path are therefore pushed down to the
file listing, and predicates on a sample's timestamp or frame ID are pushed below the decoder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.batches import (
    BATCH_BYTES,
    MATRIX_TYPE,
    Batches,
    add_fields,
    iter_rows,
    chunk_results,
)
from framevec.encoders.base import Encoder
from framevec.encoders.isolation import IsolatedEncoder, LocalEncoder, format_error
from framevec.errors import BadVideoError, SetupError
from framevec.features import POOLED, get_feature
from framevec.operators.skew import spread
from framevec.sources.cuts import (
    FRAMES_PER_PART,
    PICK_FIELDS,
    select_frames,
    subsample_and_pad,
)
from framevec.sources.decode import (
    SamplingConfig,
    decode_videos,
    nominal_timestamp,
    explode_repeats,
)
from framevec.sources.decoders import AutoDecoder, Decoder, ProbedVideo
from framevec.sources.folder import scan_videos
from framevec.sources.probe import probe

OK = "ok"
NO_SAMPLES = "no_samples"

_STATUS_FIELDS = {"status": pa.string(), "reason": pa.string()}
_PICKS_TYPE = pa.list_(pa.struct({**PICK_FIELDS, "seek": pa.float64()}))
_SAMPLE_PLAN_TYPE = pa.struct(
    {**_STATUS_FIELDS, "n_frames": pa.int64(), "picks": _PICKS_TYPE}
)
_ENCODE_RESULT_TYPE = pa.struct(
    {
        "failed_at": pa.string(),
        "complaint": pa.string(),
        "grid_cols": pa.int32(),
        "vectors": MATRIX_TYPE,
    }
)
# SQL expressions that derive a patch's position from its index within the frame.
_PATCH_POSITION_EXPRS = {
    "patch_id": "cell",
    "row_idx": "int(cell div grid_cols)",
    "col_idx": "cell % grid_cols",
}
_FILE_KEY_COLUMNS = ("location", "height", "width", "new_height", "new_width")


def register_video_folder(
    spark: SparkSession,
    name: str,
    root: str,
    encoder: Encoder,
    feature: str = POOLED.name,
    decoder: Decoder | None = None,
    sampling: SamplingConfig = SamplingConfig(),
) -> None:
    """Register :func:`build_feature_table` output for a folder as the temporary view ``name``::

        SELECT * FROM name WHERE startswith(video_path, 'lobby/') AND ts BETWEEN 60 AND 90

    Also registers ``<name>_samples``, which omits the vectors and decodes no frames. As with Spark's
    file-based tables, the folder is listed eagerly. Register it again to pick up new videos.
    """
    videos = scan_videos(spark, root)
    build_feature_table(
        videos, encoder, feature, decoder, sampling
    ).createOrReplaceTempView(name)
    build_sample_table(videos, decoder, sampling).createOrReplaceTempView(
        f"{name}_samples"
    )


def build_sample_table(
    videos: DataFrame,
    decoder: Decoder | None = None,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the samples and bad files of :func:`build_feature_table` without decoding frames."""
    return _build_sample_rows(videos, decoder or AutoDecoder(), sampling).drop(
        *_FILE_KEY_COLUMNS, "frame_no", "seek"
    )


def build_feature_table(
    videos: DataFrame,
    encoder: Encoder,
    feature: str = POOLED.name,
    decoder: Decoder | None = None,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return one row per sample of the videos in a manifest, or per patch or token of each sample.

    The columns are ``video_path``, ``frame_id``, ``status``, ``ts`` (nominal timestamp),
    ``source_ts`` (source frame timestamp), the feature vector (null if the frame has no cells) and
    ``reason``. Patch features add ``row_idx`` and ``col_idx`` after ``frame_id``, and token
    features add ``patch_id``.

    A sample's status is ``ok``, or the stage that failed: ``decode`` or ``encode``. A video without
    samples has one row with ``frame_id`` -1 and status ``read``, ``probe``, ``decode`` or
    ``no_samples``.

    Samples are partitioned in consecutive ranges, so a long video is split across many tasks.
    """
    encoder.check_features([feature])
    decoder = decoder or AutoDecoder()
    frame_bucket = F.expr(f"frame_id div {FRAMES_PER_PART}")
    repartitioned = spread(
        _build_sample_rows(videos, decoder, sampling), "video_path", frame_bucket
    )
    encode = partial(_encode_samples, decoder, encoder, feature)
    encoded = add_fields(
        repartitioned,
        [*_FILE_KEY_COLUMNS, "frame_no", "seek"],
        encode,
        _ENCODE_RESULT_TYPE,
    )
    return encoded.select(
        "*", F.posexplode_outer("vectors").alias("cell", "vector")
    ).selectExpr(
        "video_path",
        "frame_id",
        *(
            f"{_PATCH_POSITION_EXPRS[field.name]} AS {field.name}"
            for field in get_feature(feature).cell_fields
        ),
        "coalesce(failed_at, status) AS status",
        "ts",
        "source_ts",
        f"vector AS {get_feature(feature).vector_column}",
        "coalesce(complaint, reason) AS reason",
    )


def build_frame_table(
    videos: DataFrame,
    decoder: Decoder | None = None,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return one row per sample, with ``height``, ``width`` and interleaved ``pixels``.

    Like :func:`build_feature_table`, but with decoded frames instead of vectors. ``videos`` is a
    manifest or a table with ``file_bytes``. Every sample is decoded, so filter the input rather
    than the result. A failure is reported as an additional row with ``frame_id`` -1.
    """
    rows = explode_repeats(decode_videos(videos, decoder, sampling))
    status = (
        f"if(note IS NULL, '{OK}', if(note.reason IS NULL, '{NO_SAMPLES}', note.stage))"
    )
    return rows.where(
        "note IS NULL OR note.reason IS NOT NULL OR note.n_frames = 0"
    ).select(
        "video_path",
        F.expr("int(coalesce(frame_id, -1)) AS frame_id"),
        F.expr(f"{status} AS status"),
        F.when(F.isnull("note"), nominal_timestamp()).alias("ts"),
        *("source_ts", "height", "width", "pixels", "note.reason"),
    )


def _build_sample_rows(
    videos: DataFrame, decoder: Decoder, sampling: SamplingConfig
) -> DataFrame:
    """Return one row per sample with its decoding metadata, or one row for a video with none."""
    probed = probe(videos.select("video_path", "location"), decoder)
    probed = probed.withColumn("cut", sampling.cut())
    input_columns = "location", "height", "width", "failed_stage", "failure", "cut"
    plans = add_fields(
        probed, input_columns, partial(_plan_samples, decoder), _SAMPLE_PLAN_TYPE
    )
    selected_frames = plans.select(
        *plans.drop("picks").columns, F.inline_outer("picks")
    )
    return explode_repeats(selected_frames).select(
        "video_path",
        F.expr("int(coalesce(frame_id, -1)) AS frame_id"),
        "status",
        F.when(F.isnotnull("frame_no"), nominal_timestamp()).alias("ts"),
        *("source_ts", "reason", "frame_no", "seek", "location", "height", "width"),
        *(
            F.col("cut")[dimension].alias(f"new_{dimension}")
            for dimension in ("height", "width")
        ),
    )


def _plan_samples(decoder: Decoder, videos: Batches) -> Iterator[pa.StructArray]:
    """Yield sampling plans in size-bounded arrays, regardless of the number of videos per batch."""
    for batch in videos:
        plans = (_plan_video(decoder, row) for row in iter_rows(batch))
        yield from map(
            pa.concat_arrays, chunk_results(plans, pa.Array.get_total_buffer_size)
        )


def _plan_video(decoder: Decoder, row: dict) -> pa.StructArray:
    try:
        if row["failure"]:
            raise BadVideoError(row["failed_stage"], row["failure"])
        timestamps = decoder.frame_times(
            ProbedVideo(row["location"], row["height"], row["width"])
        )
        selected, n_frames = select_frames(timestamps, row["cut"])
    except BadVideoError as error:
        return pa.array(
            [{"status": error.stage, "reason": error.reason}], _SAMPLE_PLAN_TYPE
        )
    if n_frames <= 0:
        return pa.array([{"status": NO_SAMPLES}], _SAMPLE_PLAN_TYPE)
    selected = subsample_and_pad(selected, n_frames, row["cut"])
    frame_nos = selected["frame_no"]
    seek_times = pa.array(
        (timestamps[frame_nos - 1] + timestamps[frame_nos]) / 2, mask=frame_nos == 0
    )
    rows = pa.StructArray.from_arrays(
        [*(selected[name] for name in PICK_FIELDS), seek_times], [*PICK_FIELDS, "seek"]
    )
    row_list = pa.ListArray.from_arrays([0, len(rows)], rows)
    columns = [pa.array([OK]), pa.nulls(1, pa.string()), pa.array([n_frames]), row_list]
    return pa.StructArray.from_arrays(columns, _SAMPLE_PLAN_TYPE.names)


def _encode_samples(
    decoder: Decoder, encoder: Encoder, feature: str, samples: Batches
) -> Iterator[pa.StructArray]:
    def encode(
        video: ProbedVideo,
        size: tuple[int, int],
        seek_times: dict,
        frame_nos: list[int],
    ) -> list[dict]:
        """Decode and encode frames. On failure, retry each individually to isolate bad frames."""
        try:
            frames = decoder.pictures(
                video, np.array(frame_nos), *size, seek_times[frame_nos[0]]
            )
            return _features(runner, frames, feature)
        except BadVideoError as error:
            failure = {"failed_at": error.stage, "complaint": error.reason}
        if len(frame_nos) == 1:
            return [failure]
        return [
            result
            for frame_no in frame_nos
            for result in encode(video, size, seek_times, [frame_no])
        ]

    def encode_file(file_key: tuple, rows: list[dict]) -> Iterator[dict]:
        """Encode a file one batch at a time to bound memory. Repeated frames are encoded once."""
        video, size, cache = ProbedVideo(*file_key[:3]), file_key[3:], {}
        has_frames = any(row["frame_no"] is not None for row in rows)
        for chunk in batched(
            rows, _max_frames_per_batch(size, encoder) if has_frames else len(rows)
        ):
            seek_times = {
                row["frame_no"]: row["seek"]
                for row in chunk
                if row["frame_no"] is not None
            }
            cache = {
                frame_no: cache[frame_no]
                for frame_no in seek_times
                if frame_no in cache
            }
            if frame_nos := sorted(seek_times.keys() - cache.keys()):
                cache.update(zip(frame_nos, encode(video, size, seek_times, frame_nos)))
            yield from (cache.get(row["frame_no"], {}) for row in chunk)

    runner_cls = IsolatedEncoder if TaskContext.get().attemptNumber() else LocalEncoder
    with closing(runner_cls(encoder)) as runner:
        for batch in samples:
            groups = groupby(
                iter_rows(batch),
                lambda row: tuple(row[name] for name in _FILE_KEY_COLUMNS),
            )
            yield from _batch_results(
                result
                for file_key, rows in groups
                for result in encode_file(file_key, [*rows])
            )


def _batch_results(results: Iterator[dict]) -> Iterator[pa.StructArray]:
    """Group results into size-bounded arrays, regardless of the number of vectors per frame."""

    def get_size_bytes(result: dict) -> int:
        return sum(vector.nbytes for vector in result.get("vectors", ()))

    return (
        pa.array(chunk, _ENCODE_RESULT_TYPE)
        for chunk in chunk_results(results, get_size_bytes)
    )


def _max_frames_per_batch(size: tuple[int, int], encoder: Encoder) -> int:
    """Return the maximum number of frames per batch, given the memory and encoder limits."""
    max_in_memory = BATCH_BYTES // (size[0] * size[1] * 3)
    return max(1, min(FRAMES_PER_PART, max_in_memory, encoder.stack_size(*size)))


def _features(
    runner: LocalEncoder | IsolatedEncoder, frames: np.ndarray, feature: str
) -> list[dict]:
    try:
        _, grid_cols, features = runner.call("encode", frames, [feature])
    except SetupError:
        raise
    except Exception as error:
        raise BadVideoError("encode", format_error(error)) from error
    if not features:
        return [{}] * len(frames)
    embeddings = features[feature].astype(np.float32, copy=False)
    return [
        {"grid_cols": grid_cols, "vectors": list(vectors)} for vectors in embeddings
    ]
