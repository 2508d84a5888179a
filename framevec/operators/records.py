"""Parse and validate JSON records against their collection's schema, without type coercion.

A record has ``record_id`` (its arrival order), ``collection_name`` and ``record_json``.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.functions import json_values as J
from framevec.schema import DENSE_VECTOR_TYPES, INTEGER_BITS, Collection, Field

OK = "ok"


def _null_if_any_null(values: Column) -> Column:
    return F.when(~F.exists(values, F.isnull), values)


def _parse_sparse_vector(value: Column) -> Column:
    """Parse a sparse vector into a map sorted by index, rejecting duplicates such as 7 and 07."""

    def parse_entry(entry: Column) -> Column:
        index = F.when(
            entry["key"].rlike(r"\A[0-9]+\z"), entry["key"].try_cast("bigint")
        )
        number = J.as_number(entry["value"], "float")
        pair = F.struct(index.alias("index"), number.alias("number"))
        return F.when(index.isNotNull() & number.isNotNull(), pair)

    def to_map(pairs: Column) -> Column:
        is_valid = F.size(F.array_distinct(F.array_compact(pairs["index"]))) == F.size(
            pairs
        )
        return F.when(is_valid, F.map_from_entries(F.sort_array(pairs)))

    entries = F.map_entries(value.try_cast("map<string,variant>"))
    return J.let(F.transform(entries, parse_entry), to_map)


def parse_field_value(field: Field, value: Column) -> Column:
    """Parse a JSON value as the field's stored type; null if missing or invalid for the dtype."""
    dtype = field.dtype
    if dtype == "BOOL":
        return J.as_boolean(value)
    if dtype in INTEGER_BITS:
        return J.as_integer(value, field.stored_type)
    if dtype in ("FLOAT", "DOUBLE"):
        return J.as_number(value, field.stored_type)
    if dtype == "JSON":
        return F.when(~F.is_variant_null(value), value)
    if dtype == "SPARSE_FLOAT_VECTOR":
        return _parse_sparse_vector(value)
    if dtype == "ARRAY":
        element_field = dataclasses.replace(field, dtype=field.element_type)
        elements = F.transform(
            value.try_cast("array<variant>"),
            lambda x: parse_field_value(element_field, x),
        )
        return J.let(elements, _null_if_any_null)
    if dtype in DENSE_VECTOR_TYPES:
        vector = J.as_float_array(value)
        return J.let(
            vector, lambda x: F.when(F.array_size(x) == field.dim, _null_if_any_null(x))
        )
    parsed = (
        J.as_string(value) if dtype in ("STRING", "VARCHAR") else J.as_hex_bytes(value)
    )
    return (
        parsed if field.fault else J.let(parsed, lambda x: F.when(field.admits(x), x))
    )


def validate_records(
    records: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Parse each record once and validate it against its collection's schema.

    Adds ``status`` (ok, unknown_collection, bad_json or bad_field), the first invalid
    ``field_name``, and a ``values`` struct with the typed fields nested under the collection name.
    Auto-generated keys and undeclared JSON fields are ignored.
    """
    json_map = J.parse_json_strict(F.col("record_json")).try_cast("map<string,variant>")
    structs, field_errors = [], []
    for collection in collections:
        in_collection = F.col("collection_name") == collection.name
        fields = collection.supplied_fields
        values = (
            parse_field_value(field, F.col("_members")[field.name]).alias(field.name)
            for field in fields
        )
        structs.append(F.when(in_collection, F.struct(*values)).alias(collection.name))
        parsed = F.col("values")[collection.name]
        field_errors += [
            F.when(in_collection & parsed[field.name].isNull(), field.name)
            for field in fields
        ]
    is_known_collection = F.col("collection_name").isin(
        [collection.name for collection in collections]
    )
    is_object = F.col("_members").isNotNull()
    status = (
        F.when(~is_known_collection.eqNullSafe(True), "unknown_collection")
        .when(~is_object, "bad_json")
        .when(F.col("field_name").isNotNull(), "bad_field")
        .otherwise(OK)
    )
    return (
        records.withColumn("_members", json_map)
        .withColumn("values", F.struct(*structs))
        .withColumn("field_name", F.when(is_object, F.coalesce(*field_errors)))
        .withColumn("status", status)
        .drop("_members")
    )
