"""Column expressions for ``array<float>`` vectors."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(values: Column) -> Column:
    """Check that an array contains no null, NaN or infinity.

    Unlike ``forall``, these functions support codegen. ``array_contains`` is false only if the
    array contains neither the value nor a null, and the min and max of an empty array are null.
    """
    has_nan = F.array_contains(values, F.lit(math.nan).cast("float"))
    has_inf = F.array_max(values).eqNullSafe(math.inf) | F.array_min(values).eqNullSafe(
        -math.inf
    )
    return has_nan.eqNullSafe(False) & ~has_inf


def is_valid_vector(values: Column, dim: int) -> Column:
    """Check that an array has exactly ``dim`` elements, all finite. Never returns null."""
    return F.array_size(values).eqNullSafe(dim) & all_finite(values)


def are_valid_vectors(matrix: Column, dim: int) -> Column:
    """Check that every element satisfies :func:`is_valid_vector`. Never returns null."""
    dims_match = F.forall(matrix, lambda vector: F.array_size(vector).eqNullSafe(dim))
    return dims_match & all_finite(F.flatten(matrix))


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check that a vector is not all zeros, so that cosine similarity is defined for it."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision; null if either vector is null."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


class FloatFormat(NamedTuple):
    """A binary floating-point format: significand bits and the exponent range of normal numbers."""

    precision: int
    min_exponent: int
    max_exponent: int


FLOAT16 = FloatFormat(precision=11, min_exponent=-14, max_exponent=15)
BFLOAT16 = FloatFormat(precision=8, min_exponent=-126, max_exponent=127)


def quantize_vector(vector: Column | str, target: FloatFormat) -> Column:
    """Round each 32-bit element to the nearest value representable in ``target``, ties to even.

    Spark has no 16-bit float type, so the results are still 32-bit floats. Normal numbers are
    rounded with Veltkamp splitting. Subnormals are evenly spaced, so they are rounded by adding
    and then subtracting a large constant. Overflow gives infinity; NaN and null are preserved.
    """
    splitter = 2.0 ** (53 - target.precision) + 1
    rounding_bias = 1.5 * 2.0 ** (53 - target.precision + target.min_exponent)
    overflow_threshold = (2 - 2.0**-target.precision) * 2.0**target.max_exponent

    def quantize(element: Column) -> Column:
        value = element.cast("double")
        magnitude, scaled = F.abs(value), value * splitter
        return (
            F.when(
                magnitude < 2.0**target.min_exponent,
                (value + rounding_bias) - rounding_bias,
            )
            .when(magnitude < overflow_threshold, scaled - (scaled - value))
            .otherwise(value * math.inf)
            .cast("float")
        )

    return F.transform(vector, quantize)
