"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.schema import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_columns(names: Iterable[str], seed: int = 0) -> Column:
    """Hash columns of any type. The positions of nulls affect the hash."""
    values = [F.col(quoted(name)).cast("string") for name in names]
    return F.xxhash64(F.lit(seed), *map(F.isnull, values), *values)


def document_key() -> Column:
    """Build a document key that tolerates duplicate or null ids; sorts by ``doc_id``, nulls last."""
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Match the type of keys returned from Python, or a join would need another shuffle to cast.
    return key.cast("struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of that name."""
    temp_name = "_fields"
    while temp_name in map(str.lower, df.columns):
        temp_name += "_"
    struct_df = df.withColumn(temp_name, struct_col)
    added = {
        field: F.col(temp_name)[field]
        for field in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(added).drop(temp_name)


def unpack_row(df: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the ``added`` columns, replacing same-named fields.

    Operators wrap their input in this struct to avoid name collisions with their internal columns.
    """
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    ]
    # In a single select, a name inside a lambda in ``added`` could resolve to an unpacked field.
    extended_df = df.select(
        "row", *(column.alias(name) for name, column in added.items())
    )
    return extended_df.select(
        *(F.col("row")[name].alias(name) for name in names), *added
    )
