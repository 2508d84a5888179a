"""Column expressions for image dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum size of a single binary value.
MAX_IMAGE_BYTES = 2**31 - 1


def scale_side(side: Column, shorter_side: Column, target_length: Column) -> Column:
    """Scale ``side`` by ``target_length / shorter_side``; a null target leaves it unchanged.

    Rounds half to even. The scale factor is computed first, which affects borderline cases:
    45 * (7 / 10) is just below 31.5 and rounds to 31.
    """
    scaled = F.rint(side * F.try_divide(target_length, shorter_side))
    return F.coalesce(scaled.cast("bigint"), side)


def align_side(side: Column, multiple: Column) -> Column:
    """Round ``side`` down to a multiple of ``multiple``; a null multiple leaves it unchanged."""
    return side - F.coalesce(F.try_mod(side, multiple), F.lit(0))


def target_size(
    height: Column, width: Column, short_side: Column, multiple: Column
) -> tuple[Column, Column]:
    """Return the height and width after scaling to ``short_side`` and aligning to ``multiple``."""
    shorter_side = F.least(height, width)
    new_height, new_width = (
        align_side(scale_side(side, shorter_side, short_side), multiple).try_cast("int")
        for side in (height, width)
    )
    return new_height, new_width


def target_size_error(height: Column, width: Column) -> Column:
    """Return the error message for an invalid :func:`target_size`, or null if it is valid."""
    n_bytes = height.cast("double") * width * 3
    is_too_large = n_bytes.isNull() | (n_bytes > MAX_IMAGE_BYTES)
    return F.when(n_bytes == 0, "a side scales to 0").when(
        is_too_large, "the picture is too large"
    )


def is_valid_frame() -> Column:
    """Check that ``pixels`` holds exactly one RGB image of ``height`` by ``width``."""
    return F.expr(
        "coalesce(height > 0 AND width > 0 AND octet_length(pixels) = 3D * height * width, false)"
    )
