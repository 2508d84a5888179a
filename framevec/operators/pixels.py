"""Operators on image DataFrames with ``height``, ``width`` and interleaved RGB ``pixels``.

The image transforms drop invalid images and pass all other columns through. They operate row by
row, so they do not shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.batches import (
    BATCH_BYTES,
    MATRIX_TYPE,
    VECTOR_TYPE,
    Batches,
    extend_batch,
    extend_schema,
    map_batches,
    iter_image_batches,
    to_binary,
    to_list_array,
)
from framevec.errors import ConfigError
from framevec.functions import pictures as P
from framevec.functions.geometry import is_valid_frame, target_size_error, target_size
from framevec.operators.versions import drop_copies

FRAME_KEY = ["video_path", "frame_no"]


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Deduplicate redelivered frames by ``FRAME_KEY``."""
    return drop_copies(frames, FRAME_KEY)


def _stack_size(height: int, width: int) -> int:
    return BATCH_BYTES // (height * width * 3 * np.float32().itemsize)


def _transform_image_batches(
    function: Callable[[np.ndarray], dict], schema: pa.Schema, frames: Batches
) -> Batches:
    for batch in frames:
        for rows, images in iter_image_batches(batch, _stack_size):
            yield extend_batch(rows, schema, **function(images))


def _replace_pixels(
    frames: DataFrame, function: Callable[[np.ndarray], dict], **columns: pa.DataType
) -> DataFrame:
    schema = extend_schema(frames.drop("pixels"), **columns)
    return map_batches(
        frames.where(is_valid_frame()),
        partial(_transform_image_batches, function, schema),
        schema,
    )


def to_channels_first(frames: DataFrame) -> DataFrame:
    """Convert ``pixels`` from interleaved (HWC) to channels-first (CHW) layout."""

    def to_planar(images: np.ndarray) -> dict:
        return {"pixels": to_binary(P.channels_first(images))}

    return _replace_pixels(frames, to_planar, pixels=pa.binary())


def patchify(frames: DataFrame, cell_side: int = P.CELL_SIDE) -> DataFrame:
    """Replace ``pixels`` with grid encoder input: normalised ``pixel_values`` per cell.

    Adds ``grid_rows`` and ``grid_cols``. Images smaller than one cell are dropped.
    """

    def to_patches(images: np.ndarray) -> dict:
        grid = P.normalise(P.split_into_cells(images, cell_side))
        n_images, n_rows, n_cols, patch_dim = grid.shape
        values = to_list_array(grid.reshape(n_images, n_rows * n_cols, patch_dim))
        return {"grid_rows": n_rows, "grid_cols": n_cols, "pixel_values": values}

    filtered_df = frames.where(F.least("height", "width") >= cell_side)
    return _replace_pixels(
        filtered_df,
        to_patches,
        grid_rows=pa.int32(),
        grid_cols=pa.int32(),
        pixel_values=MATRIX_TYPE,
    )


def preprocess_square_inputs(
    frames: DataFrame, crop_size: int = P.SQUARE_SIDE
) -> DataFrame:
    """Replace ``pixels`` with token encoder input: a normalised square centre crop.

    ``pixel_values`` is channels-first and has the same length for every image.
    """

    def crop_and_normalise(images: np.ndarray) -> dict:
        values = P.normalise(P.channels_first(P.centre_crop(images, crop_size)))
        return {"pixel_values": to_list_array(values.reshape(len(images), -1))}

    return _replace_pixels(frames, crop_and_normalise, pixel_values=VECTOR_TYPE)


def _resize_batches(schema: pa.Schema, frames: Batches) -> Batches:
    for batch in frames:
        yield extend_batch(
            batch.filter(batch["reason"].is_valid()), schema, pixels=None
        )
        for rows, images in iter_image_batches(
            batch.filter(batch["reason"].is_null()), _stack_size
        ):
            height = rows["_height"][0].as_py()
            width = rows["_width"][0].as_py()
            is_resized = (height, width) != images.shape[1:3]
            chunk_size = max(1, _stack_size(height, width))
            for start in range(0, len(images), chunk_size):
                chunk = slice(start, start + chunk_size)
                pixels = to_binary(P.resize(images[chunk], height, width))
                yield extend_batch(
                    rows[chunk],
                    schema,
                    height=height,
                    width=width,
                    resized=is_resized,
                    pixels=pixels,
                )


def resize(
    frames: DataFrame, short_side: int | None = None, multiple: int = 1
) -> DataFrame:
    """Resize each image to ``short_side``, with both sides divisible by ``multiple``; never crop.

    Adds ``resized`` and ``reason``. If the target size is invalid, for example because a side would
    shrink to zero, the row has a ``reason`` and null ``pixels``. Invalid frames are dropped.
    """
    if multiple < 1 or (short_side is not None and short_side < 1):
        raise ConfigError("the shorter side and the multiple must be positive")
    height, width = target_size(
        F.col("height"), F.col("width"), F.lit(short_side).cast("int"), F.lit(multiple)
    )
    sized_df = frames.where(is_valid_frame()).withColumns(
        {"_height": height, "_width": width}
    )
    sized_df = sized_df.withColumn(
        "reason", target_size_error(F.col("_height"), F.col("_width"))
    )
    new_columns = {"resized": pa.bool_(), "pixels": pa.binary(), "reason": pa.string()}
    schema = extend_schema(frames.drop("pixels"), **new_columns)
    return map_batches(sized_df, partial(_resize_batches, schema), schema)
