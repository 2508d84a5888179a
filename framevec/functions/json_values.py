"""Strict accessors for JSON variant values: each returns null where a cast would coerce."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# With this setting, a duplicate key takes its last value, as in most JSON parsers.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_NUMBER_TYPE_PATTERN = r"(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))"
_ANCHORED_DECIMAL_PATTERN = rf"\A{DECIMAL_PATTERN}\z"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def parse_json_strict(text: Column) -> Column:
    """Parse text that is exactly one JSON value; return null otherwise.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by a hash-based sentinel that the input cannot predict. The
    sentinel is the second element only if nothing trails the value.
    """
    sentinel = F.hex(F.xxhash64(text))

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            get_json_field(pair, "$[0]"),
        )

    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return let(F.try_parse_json(wrapped), unwrap_if_valid)


def get_json_field(value: Column | str, path: str) -> Column:
    """Extract the value at a JSON path such as ``$.format.duration``."""
    return F.try_variant_get(value, path, "variant")


def _cast_if_type_matches(value: Column, type_pattern: str, target_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(f"^{type_pattern}$"),
        value.try_cast(target_type),
    )


def as_boolean(value: Column) -> Column:
    return _cast_if_type_matches(value, "BOOLEAN", "boolean")


def as_integer(value: Column, target_type: str) -> Column:
    """Cast an integer literal that fits in ``target_type``; 2.0 and "2" both return null."""
    return _cast_if_type_matches(value, "BIGINT", target_type)


def as_number(value: Column, target_type: str) -> Column:
    return _cast_if_type_matches(value, _NUMBER_TYPE_PATTERN, target_type)


def as_string(value: Column) -> Column:
    return _cast_if_type_matches(value, "STRING", "string")


def as_float_array(value: Column) -> Column:
    """Cast an array of numbers to ``array<float>``; JSON nulls become null elements."""
    return _cast_if_type_matches(
        value, f"ARRAY<{_NUMBER_TYPE_PATTERN}>", "array<float>"
    )


def as_hex_bytes(value: Column) -> Column:
    """Decode an even-length hexadecimal string to bytes."""
    digits = as_string(value)
    return F.when(
        (F.length(digits) % 2 == 0) & ~digits.rlike("[^0-9a-fA-F]"), F.unhex(digits)
    )


def parse_number(value: Column) -> Column:
    """Parse a finite number in decimal notation, quoted or unquoted."""
    text = value.try_cast("string")
    number = text.try_cast("double")
    return F.when(
        text.rlike(_ANCHORED_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number
    )
