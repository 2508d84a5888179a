"""The boundary between Spark and NumPy: Arrow batches in, Arrow batches out, no Python lists."""

from __future__ import annotations

import typing
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_schema

from framevec.session import ship_package

Batches = Iterator[pa.RecordBatch]

# Python memory does not spill, so stages that expand their input emit batches of about this size.
BATCH_BYTES = 16 << 20
# As Python objects, small rows take many times their Arrow size, so few are held at a time.
ROW_CONVERSION_BATCH_SIZE = 256

VECTOR_TYPE = pa.list_(pa.float32())
MATRIX_TYPE = pa.list_(VECTOR_TYPE)
TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")


def map_batches(
    rows: DataFrame,
    function: Callable[[Batches], Batches],
    schema: pa.Schema,
    profile: ResourceProfile | None = None,
) -> DataFrame:
    """Run ``function`` over each partition's non-empty batches on the executors.

    ``profile`` says what resources the tasks of its stage need, if not the session's usual ones.
    """
    ship_package(rows.sparkSession)

    def run(batches: Batches) -> Batches:
        return function(batch for batch in batches if batch.num_rows)

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, from_arrow_schema(schema), profile=profile)


def add_fields(
    rows: DataFrame,
    inputs: Sequence[str],
    function: Callable[[Batches], Iterator[pa.StructArray]],
    fields: pa.StructType,
) -> DataFrame:
    """Add the ``fields`` that ``function`` makes of each row's ``inputs``, one array per batch.

    Unlike with :func:`map_batches`, Spark applies filters on the other columns first, so the
    function never sees the rows that they rule out.
    """
    ship_package(rows.sparkSession)

    def run(structs: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        return function(map(pa.RecordBatch.from_struct_array, structs))

    run.__name__ = getattr(function, "func", function).__name__
    added = F.arrow_udf(run, from_arrow_type(fields))(F.struct(*inputs))
    # Outside a generator, the call would be copied into every filter on one of its fields.
    return rows.select("*", F.inline_outer(F.array(added)))


def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """A batch's rows as dictionaries, of which only a few exist at a time."""
    for start in range(0, batch.num_rows, ROW_CONVERSION_BATCH_SIZE):
        yield from batch.slice(start, ROW_CONVERSION_BATCH_SIZE).to_pylist()


def chunk_results[T](
    results: Iterator[T], size_of: Callable[[T], int]
) -> Iterator[list[T]]:
    """Gather one result per row into lists that are bounded both in length and in bytes."""
    waiting, n_bytes = [], 0
    for result in results:
        waiting.append(result)
        n_bytes += size_of(result)
        if n_bytes >= BATCH_BYTES or len(waiting) == ROW_CONVERSION_BATCH_SIZE:
            yield waiting
            waiting, n_bytes = [], 0
    if waiting:
        yield waiting


def extend_schema(rows: DataFrame, **added: pa.DataType) -> pa.Schema:
    """The columns of ``rows`` followed by the ``added`` ones."""
    return pa.schema([*to_arrow_schema(rows.schema), *added.items()])


def extend_batch(batch: pa.RecordBatch, schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Fill ``schema`` from ``columns``, else from ``batch``, else with nulls.

    A column may be an Arrow array, a NumPy array, or one value for all rows.
    """

    def column(field: pa.Field) -> pa.Array:
        if field.name not in columns and field.name in present:
            return batch[field.name]
        values = columns.get(field.name)
        if isinstance(values, pa.Array):
            return values
        if isinstance(values, np.ndarray):
            return pa.array(values, field.type)
        return pa.repeat(pa.scalar(values, field.type), batch.num_rows)

    present = set(batch.schema.names)
    return pa.RecordBatch.from_arrays(
        [column(field) for field in schema], schema=schema
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Stack a column of equally long vectors into a ``[rows, width]`` array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(values: np.ndarray) -> pa.Array:
    """Turn an array into a column with one level of lists per axis after the first."""
    column = pa.array(values.reshape(-1))
    for length in reversed(values.shape[1:]):
        offsets = np.arange(0, len(column) + 1, length, dtype=np.int32)
        column = pa.ListArray.from_arrays(offsets, column)
    return column


def to_binary(data: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Turn bytes into a binary column: one value per ``lengths`` entry, or per first-axis row."""
    if lengths is None:
        lengths = np.full(len(data), data[0].size)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def to_bytes(values: pa.Array) -> np.ndarray:
    """View a column of equally long binary values as a ``[rows, length]`` array."""
    _, offsets, data = values.cast(pa.binary()).buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].reshape(len(values), -1)


def group_indices_by_label(labels: np.ndarray) -> list[np.ndarray]:
    """Group the positions of ``labels`` by value, keeping their order within each group."""
    order = np.argsort(labels, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
        if len(order)
        else []
    )


def iter_image_batches(
    frames: pa.RecordBatch, stack_size: Callable[[int, int], int]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup intact frames into ``[n, height, width, 3]`` stacks, each with its rows.

    ``stack_size`` tells how many pictures of a given height and width may be stacked.
    """
    heights = frames["height"].to_numpy()
    widths = frames["width"].to_numpy()
    for same_size in group_indices_by_label(heights.astype(np.int64) << 32 | widths):
        height = int(heights[same_size[0]])
        width = int(widths[same_size[0]])
        step = max(1, stack_size(height, width))
        for start in range(0, len(same_size), step):
            rows = frames.take(same_size[start : start + step])
            yield rows, to_bytes(rows["pixels"]).reshape(-1, height, width, 3)
