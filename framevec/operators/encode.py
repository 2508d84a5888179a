"""Run an encoder over frames through the DataFrame API or a SQL table function."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from framevec.batches import (
    MATRIX_TYPE,
    Batches,
    extend_batch,
    extend_schema,
    map_batches,
    iter_image_batches,
    to_bytes,
    to_list_array,
)
from framevec.encoders.base import EncoderOutput, Encoder, PackingEncoder
from framevec.encoders.health import CircuitBreaker, is_out_of_memory
from framevec.encoders.isolation import IsolatedEncoder, LocalEncoder, format_error
from framevec.errors import ConfigError, EncoderCrashError, EncoderError, SetupError
from framevec.features import POOLED
from framevec.functions.geometry import is_valid_frame
from framevec.notes import NOTE_ARROW_TYPE, failure_note, new_note
from framevec.operators.packing import FramePacker
from framevec.session import ship_package

NO_CELLS_REASON = "the picture is too small to hold a grid cell"
INVALID_PIXELS_REASON = "the pixels do not match the picture's size"

# A full-size frame can produce more vectors than fit in one Spark row.
VALUES_PER_ROW = 1 << 20
# After a device out-of-memory error, cap later batches at this fraction of the failed pixel count.
SHRINK_FACTOR = 0.75

_IMAGE_COLUMNS = ("height", "width", "pixels")
_FEATURE_COLUMNS = {
    "feature_name": pa.string(),
    "grid_rows": pa.int32(),
    "grid_cols": pa.int32(),
    "vectors": MATRIX_TYPE,
}


def _feature_batches(
    rows: pa.RecordBatch, encoded: EncoderOutput, schema: pa.Schema
) -> Batches:
    """Yield one row per frame and feature, or one per chunk if ``schema`` has ``first_cell``."""
    dtype = schema.field("vectors").type.value_type.value_type.to_pandas_dtype()
    for name, vectors in encoded.features.items():
        vectors, dim = vectors.astype(dtype, copy=False), vectors.shape[2]
        step = (
            max(1, VALUES_PER_ROW // dim)
            if "first_cell" in schema.names
            else vectors.shape[1]
        )
        for start in range(0, vectors.shape[1], step):
            yield extend_batch(
                rows,
                schema,
                feature_name=name,
                grid_rows=encoded.grid_rows,
                grid_cols=encoded.grid_cols,
                first_cell=start,
                vectors=to_list_array(vectors[:, start : start + step]),
            )


@dataclass(frozen=True)
class _EncodeTaskConfig:
    """Configuration shared by all tasks of an encoding job."""

    encoder: Encoder
    features: list[str]
    schema: pa.Schema
    whole_videos: bool = False
    cell_budget: int | None = None
    isolated: bool = False
    guarded: bool = False


def _encode(orders: _EncodeTaskConfig, frames: Batches) -> Batches:
    # Isolate the encoder on retries, since an input image may have crashed the previous attempt.
    isolate = orders.isolated or TaskContext.get().attemptNumber() > 0
    with closing(
        (IsolatedEncoder if isolate else LocalEncoder)(orders.encoder)
    ) as runner:
        yield from _EncodeTask(orders, runner).encode(frames)


class _EncodeTask:
    """Batch a task's frames into encoder calls and isolate the frames that fail."""

    def __init__(
        self, orders: _EncodeTaskConfig, runner: LocalEncoder | IsolatedEncoder
    ):
        self._orders, self._running = orders, runner
        budget = orders.cell_budget
        self._packer = (
            FramePacker(partial(runner.call, "grid_size"), budget) if budget else None
        )
        self._breaker = CircuitBreaker(runner, orders.features)
        self._deadly_videos: list[str] = []
        self._n_failed, self._most_pixels = 0, math.inf

    def encode(self, frames: Batches) -> Batches:
        for batch in frames:
            is_note = batch["note"].is_valid()
            if is_note.true_count:
                yield extend_batch(batch.filter(is_note), self._orders.schema)
                batch = batch.filter(pc.invert(is_note))
            yield from self._pack(batch) if self._packer else self._stack(batch)
            if self._orders.whole_videos and batch.num_rows:
                first_indices = pc.index_in(
                    batch["video_path"].unique(), batch["video_path"]
                )
                yield self._notes_on(batch.drop_columns("pixels").take(first_indices))
        for rows in self._packer.rest() if self._packer else ():
            yield from self._attempt(rows)
        self._breaker.check()

    def _stack(self, batch: pa.RecordBatch) -> Batches:
        for rows, _ in iter_image_batches(batch, self._orders.encoder.stack_size):
            yield from self._attempt(rows)

    def _pack(self, batch: pa.RecordBatch) -> Batches:
        has_cells = self._packer.grids(batch).all(axis=1)
        if not has_cells.all():
            yield self._notes_on(batch.filter(~has_cells), NO_CELLS_REASON)
        for rows in self._packer.add(batch.filter(has_cells)):
            yield from self._attempt(rows)

    def _attempt(self, rows: pa.RecordBatch) -> Batches:
        """Encode a batch, splitting it on failure to isolate the bad frames.

        A batch can span videos, so one bad frame must not fail the rest.
        """
        if self._deadly_videos:
            is_skipped = pc.is_in(rows["video_path"], pa.array(self._deadly_videos))
            rows = rows.filter(pc.invert(is_skipped))
        if not rows.num_rows:
            return
        if rows.num_rows > 1 and _count_pixels(rows) > self._most_pixels:
            yield from self._in_parts(rows, math.ceil(rows.num_rows / 2))
            return
        try:
            results = (
                self._call_packed(rows) if self._packer else [self._call_stacked(rows)]
            )
        except SetupError:
            raise
        except Exception as error:
            # Release the exception before retrying, since its traceback retains device memory.
            results, reason, crashed = (
                [],
                format_error(error),
                isinstance(error, EncoderCrashError),
            )
        if not results:
            yield from self._narrow_down(
                rows, reason, crashed or self._breaker.end_if_spoilt()
            )
        for rows, encoded in results:
            if self._orders.guarded:
                self._breaker.note_result(_to_image_array(rows[:1])[0], encoded)
            if not encoded.features:
                yield self._notes_on(rows, NO_CELLS_REASON)
            yield from _feature_batches(rows, encoded, self._orders.schema)

    def _in_parts(self, rows: pa.RecordBatch, batch_size: int) -> Batches:
        for start in range(0, rows.num_rows, batch_size):
            yield from self._attempt(rows[start : start + batch_size])

    def _narrow_down(self, rows: pa.RecordBatch, reason: str, crashed: bool) -> Batches:
        if rows.num_rows > 1:
            n_failed_before = self._n_failed
            # After a crash, retry frame by frame: bisecting would restart the encoder repeatedly.
            yield from self._in_parts(
                rows, 1 if crashed else math.ceil(rows.num_rows / 2)
            )
            if is_out_of_memory(reason) and self._n_failed == n_failed_before:
                self._most_pixels = min(
                    self._most_pixels, SHRINK_FACTOR * _count_pixels(rows)
                )
            return
        self._n_failed += 1
        if crashed or self._orders.guarded:
            self._breaker.note_failure()
        if crashed and self._orders.whole_videos:
            self._deadly_videos += rows["video_path"].to_pylist()
        yield self._notes_on(rows, reason)

    def _call_stacked(
        self, rows: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, EncoderOutput]:
        return rows, self._running.call(
            "encode", _to_image_array(rows), self._orders.features
        )

    def _call_packed(
        self, rows: pa.RecordBatch
    ) -> list[tuple[pa.RecordBatch, EncoderOutput]]:
        """Run one packed forward pass and split its output by runs of same-size frames."""
        grids = self._packer.grids(rows)
        offsets = np.append(0, grids.prod(axis=1).cumsum())
        is_new_size = np.diff(rows["height"], prepend=0) | np.diff(
            rows["width"], prepend=0
        )
        runs = list(pairwise([*np.flatnonzero(is_new_size), rows.num_rows]))
        images = [
            image for start, stop in runs for image in _to_image_array(rows[start:stop])
        ]
        vectors = self._running.call("packed_patches", images, grids)
        if len(vectors) != offsets[-1]:
            raise SetupError(
                f"the encoder gave {len(vectors)} vectors for {offsets[-1]} cells"
            )
        rows = rows.append_column(
            "pass_id", pa.repeat(self._packer.new_pass_id(), rows.num_rows)
        )
        rows = rows.append_column("cell_offset", pa.array(offsets[:-1], pa.int32()))
        results = []
        for start, stop in runs:
            grid = vectors[offsets[start] : offsets[stop]].reshape(
                stop - start, *grids[start], -1
            )
            results.append(
                (rows[start:stop], EncoderOutput.of_grid(grid, self._orders.features))
            )
        return results

    def _notes_on(
        self, rows: pa.RecordBatch, reason: str | None = None
    ) -> pa.RecordBatch:
        note = new_note("encode", reason, device=self._running.device)
        return extend_batch(rows, self._orders.schema, note=note)


def _count_pixels(rows: pa.RecordBatch) -> int:
    return rows["height"].to_numpy().astype(np.int64) @ rows["width"].to_numpy()


def _to_image_array(same_size_rows: pa.RecordBatch) -> np.ndarray:
    height, width = (same_size_rows[side][0].as_py() for side in ("height", "width"))
    return to_bytes(same_size_rows["pixels"]).reshape(-1, height, width, 3)


def validate_cell_budget(encoder: Encoder, cell_budget: int | None) -> None:
    """Raise ``ConfigError`` if a given budget is not positive or the encoder cannot pack frames."""
    if cell_budget is not None and (
        cell_budget < 1 or not isinstance(encoder, PackingEncoder)
    ):
        raise ConfigError(
            "packing needs a positive budget of cells, and an encoder that can pack"
        )


def encode_frames(
    frames: DataFrame,
    encoder: Encoder,
    features: Sequence[str],
    *,
    whole_videos: bool = False,
    doubles: bool = False,
    whole: bool = False,
    cell_budget: int | None = None,
    isolated: bool = False,
    guarded: bool = False,
    profile: ResourceProfile | None = None,
) -> DataFrame:
    """Encode each frame once and return the requested features, tagged by feature name.

    ``frames`` must have ``height``, ``width`` and interleaved ``pixels``; other columns are passed
    through. The result adds ``feature_name``, ``grid_rows``, ``grid_cols``, and a chunk of
    ``vectors`` starting at cell ``first_cell``. A frame that cannot be encoded produces a failure
    ``note`` without failing the job. ``doubles`` keeps means in double precision for further
    averaging. ``whole`` disables chunking: each frame produces one row per feature regardless of
    size, and ``first_cell`` is omitted.

    Frames of the same size are batched together. With a ``cell_budget``, frames of any size are
    packed into forward passes of at most that many cells, and an oversized frame gets its own pass.
    Rows then also have a ``pass_id`` and a ``cell_offset``, the number of cells preceding the frame
    in that pass. If a batch runs out of memory and no single frame is the cause, the task reduces
    the size of later batches.

    Retried tasks, and all tasks if ``isolated`` is set, run the encoder in a subprocess, so a frame
    that crashes it is recorded as an ordinary failure. With ``whole_videos``, the task then skips
    the rest of that video, and notes record when and on which device each video was encoded.
    The job fails if the encoder crashes on every image or, with ``guarded``, if it fails on every
    image without crashing. ``profile`` is the resource profile for the encoding tasks.
    """
    encoder.check_features(features)
    validate_cell_budget(encoder, cell_budget)
    if "note" not in frames.columns:
        frames = frames.withColumn(
            "note",
            F.when(~is_valid_frame(), failure_note("decode", INVALID_PIXELS_REASON)),
        )
    passthrough_df = frames.drop(*_IMAGE_COLUMNS, "note")
    new_columns = _FEATURE_COLUMNS | (
        {"vectors": pa.list_(pa.list_(pa.float64()))} if doubles else {}
    )
    new_columns |= {} if whole else {"first_cell": pa.int32()}
    new_columns |= (
        {"pass_id": pa.string(), "cell_offset": pa.int32()} if cell_budget else {}
    )
    schema = extend_schema(passthrough_df, **new_columns, note=NOTE_ARROW_TYPE)
    config = _EncodeTaskConfig(
        encoder, list(features), schema, whole_videos, cell_budget, isolated, guarded
    )
    return map_batches(frames, partial(_encode, config), schema, profile)


def encode_pooled_vectors(
    frames: DataFrame, encoder: Encoder, column: str, doubles: bool = False
) -> DataFrame:
    """Replace each image with the mean of its cell vectors, dropping frames that have none."""
    encoded_df = encode_frames(frames, encoder, [POOLED.name], doubles=doubles).where(
        "note IS NULL"
    )
    passthrough_columns = frames.drop(*_IMAGE_COLUMNS, "note").columns
    return encoded_df.select(*passthrough_columns, F.get("vectors", 0).alias(column))


def explode_vectors(encoded_df: DataFrame) -> DataFrame:
    """Explode to one row per ``vector``, with its ``patch_id``, ``row_idx`` and ``col_idx``.

    Rows without vectors, such as notes, are kept.
    """
    exploded_df = encoded_df.select(
        "*", F.posexplode_outer("vectors").alias("patch_id", "vector")
    )
    return exploded_df.withColumns(
        {
            "patch_id": F.expr("first_cell + patch_id"),
            "row_idx": F.expr("int((first_cell + patch_id) div grid_cols)"),
            "col_idx": F.expr("(first_cell + patch_id) % grid_cols"),
        }
    ).drop("vectors", "first_cell")


_SQL_KEY_COLUMNS = {"video_path": pa.string(), "frame_id": pa.int32()}
_SQL_FRAME_SCHEMA = pa.schema(
    _SQL_KEY_COLUMNS | dict(zip(_IMAGE_COLUMNS, (pa.int32(), pa.int32(), pa.binary())))
)
_SQL_RESULT_SCHEMA = pa.schema(_SQL_KEY_COLUMNS | _FEATURE_COLUMNS)
_SQL_OUTCOME_SCHEMA = _SQL_RESULT_SCHEMA.append(pa.field("reason", pa.string()))


def _extract_for_sql(
    encoders: Mapping[str, Encoder],
    frames: pa.RecordBatch,
    name: str,
    features: list[str],
) -> Batches:
    """Yield the features of a batch of frames, plus a row with a ``reason`` for each failure."""
    if name not in encoders:
        raise ConfigError(f"unknown model {name!r}; choose from {sorted(encoders)}")
    encoders[name].check_features(features)
    schema = _SQL_RESULT_SCHEMA.append(pa.field("note", NOTE_ARROW_TYPE))
    for rows in _encode(
        _EncodeTaskConfig(encoders[name], features, schema),
        iter([_add_failure_notes(frames)]),
    ):
        reasons = pc.struct_field(rows["note"], "reason")
        has_cells = pc.not_equal(reasons, NO_CELLS_REASON).fill_null(True)
        yield extend_batch(rows, _SQL_OUTCOME_SCHEMA, reason=reasons).filter(has_cells)


def _add_failure_notes(frames: pa.RecordBatch) -> pa.RecordBatch:
    """Add a failure note to rows without a valid image, using their existing ``reason`` if set."""
    rows = frames.select(_SQL_FRAME_SCHEMA.names).cast(_SQL_FRAME_SCHEMA)
    heights, widths, n_bytes = (
        column.fill_null(0).to_numpy().astype(np.int64)
        for column in (rows["height"], rows["width"], pc.binary_length(rows["pixels"]))
    )
    is_valid = (heights > 0) & (widths > 0) & (n_bytes == heights * widths * 3)
    reasons = (
        frames["reason"].to_pylist()
        if "reason" in frames.schema.names
        else repeat(None)
    )
    notes = [
        None if ok else new_note("decode", reason or INVALID_PIXELS_REASON)
        for ok, reason in zip(is_valid, reasons)
    ]
    return rows.append_column("note", pa.array(notes, NOTE_ARROW_TYPE))


def _drop_failures(outcomes: pa.RecordBatch) -> pa.RecordBatch:
    if failures := outcomes.filter(outcomes["reason"].is_valid())[:1].to_pylist():
        raise EncoderError(
            "frame {frame_id} of {video_path!r}: {reason}".format(**failures[0])
        )
    return outcomes.drop_columns("reason")


def register_sql_function(
    spark: SparkSession, encoders: Mapping[str, Encoder], name: str = "extract_features"
) -> None:
    """Register a SQL table function (UDTF) that runs the named ``encoders``::

        SELECT * FROM extract_features(TABLE(samples), 'my_encoder', array('video_embedding'))

    Each input row needs ``video_path``, ``frame_id`` and a valid image, like the rows of
    :func:`framevec.sources.video_tables.build_frame_table` with status ``ok``. The result has one
    row per frame and feature, with the grid size and vectors; frames too small for a grid cell are
    dropped. A frame that cannot be encoded fails the query with an error identifying the frame.

    The ``try_<name>`` variant instead returns one row with a ``reason`` for such a frame, including
    when the frame crashes the encoder and Spark retries the task. Rows without an image keep their
    existing ``reason``, so an unfiltered frame table can be passed and its bad files are reported
    in the result.
    """
    ship_package(spark)
    encoders = dict(encoders)

    def extract(frames: pa.RecordBatch, model: pa.Array, features: pa.Array) -> Batches:
        return _extract_for_sql(encoders, frames, model[0].as_py(), features[0].as_py())

    @F.arrow_udtf(returnType=from_arrow_schema(_SQL_RESULT_SCHEMA))
    class ExtractFeatures:
        def eval(self, frames, model, features):
            yield from map(_drop_failures, extract(frames, model, features))

    @F.arrow_udtf(returnType=from_arrow_schema(_SQL_OUTCOME_SCHEMA))
    class TryExtractFeatures:
        def eval(self, frames, model, features):
            yield from extract(frames, model, features)

    spark.udtf.register(name, ExtractFeatures)
    spark.udtf.register(f"try_{name}", TryExtractFeatures)
