"""Table schemas: collections with typed, constrained fields, and plain metadata tables."""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from framevec.errors import ConfigError
from framevec.functions.vectors import (
    BFLOAT16,
    FLOAT16,
    is_valid_vector,
    quantize_vector,
)

# Maps each supported field dtype to its Spark SQL type. ARRAY is also supported, and is stored
# as an array of its element type.
SPARK_SQL_TYPES = {
    "BOOL": "boolean",
    "INT8": "tinyint",
    "INT16": "smallint",
    "INT32": "int",
    "INT64": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "STRING": "string",
    "VARCHAR": "string",
    "JSON": "variant",
    "GEOMETRY": "binary",
    "FLOAT_VECTOR": "array<float>",
    "BINARY_VECTOR": "binary",
    "FLOAT16_VECTOR": "array<float>",
    "BFLOAT16_VECTOR": "array<float>",
    "SPARSE_FLOAT_VECTOR": "map<bigint,float>",
}
INTEGER_BITS = {"INT8": 8, "INT16": 16, "INT32": 32, "INT64": 64}
HALF_PRECISION_FORMATS = {"FLOAT16_VECTOR": FLOAT16, "BFLOAT16_VECTOR": BFLOAT16}
DENSE_VECTOR_TYPES = ("FLOAT_VECTOR", *HALF_PRECISION_FORMATS)
TYPES_REQUIRING_DIM = (*DENSE_VECTOR_TYPES, "BINARY_VECTOR")


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Field:
    """A collection field, as declared in a job file."""

    name: str
    dtype: str
    dim: int | None = None
    max_length: int | None = None
    element_type: str | None = None
    is_primary: bool = False
    auto_id: bool = False

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Field:
        """Parse a field definition without validating it; unknown keys are ignored."""
        keys = (attribute.name for attribute in dataclasses.fields(cls))
        kwargs = {key: config[key] for key in keys if config.get(key) is not None}
        return cls(**{"name": None, "dtype": None, **kwargs})

    @property
    def fault(self) -> str | None:
        """The validation error for this field definition, or None if it is valid."""
        if self.dtype == "ARRAY":
            return (
                None
                if self.element_type in SPARK_SQL_TYPES
                else "ARRAY needs a known element_type"
            )
        if self.dtype not in SPARK_SQL_TYPES:
            return f"unknown dtype {self.dtype!r}"
        if self.dtype in TYPES_REQUIRING_DIM and self.dim is None:
            return f"{self.dtype} needs dim"
        if self.dtype == "VARCHAR" and self.max_length is None:
            return "VARCHAR needs max_length"
        return None

    @property
    def stored_type(self) -> str | None:
        if self.fault:
            return None
        return (
            SPARK_SQL_TYPES.get(self.dtype)
            or f"array<{SPARK_SQL_TYPES[self.element_type]}>"
        )

    @property
    def attributes(self) -> dict[str, Any]:
        """The declared attributes other than the name, stored as column metadata."""
        return {
            key: value for key, value in vars(self).items() if value and key != "name"
        }

    @property
    def integer_limit(self) -> int | None:
        """The exclusive upper bound of an integer dtype, or None for other dtypes."""
        return (
            2 ** (INTEGER_BITS[self.dtype] - 1) if self.dtype in INTEGER_BITS else None
        )

    def admits(self, value: Column) -> Column:
        """Check that a value is non-null and satisfies the declared range, length or dimension."""
        if self.integer_limit:
            return value.try_cast(self.stored_type).isNotNull()
        if self.dtype in DENSE_VECTOR_TYPES:
            return is_valid_vector(value, self.dim)
        if self.dtype == "VARCHAR":
            return value.isNotNull() & (F.octet_length(value) <= self.max_length)
        if self.dtype == "BINARY_VECTOR":
            return F.bit_length(value).eqNullSafe(self.dim)
        return value.isNotNull()

    def __str__(self) -> str:
        size = self.dim or self.max_length
        return f"{self.name} {self.dtype}" + (f"({size})" if size else "")


class Table:
    """A named table with a fixed schema. Its ``auto_key`` column is generated on write.

    Set ``by_video`` to partition by ``video_path`` when rows are looked up or replaced per video.
    """

    def __init__(
        self,
        name: str,
        columns: str,
        auto_key: str | None = None,
        by_video: bool = False,
    ):
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ConfigError(f"{name!r} is not a table name")
        self.name = name
        self.columns = columns
        self.auto_key = auto_key
        self.by_video = by_video

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conversions(self) -> dict[str, Column]:
        """Return write-time conversion expressions for columns that need more than a cast."""
        return {}


class Collection(Table):
    """A feature table with field constraints. Invalid definitions raise ``ConfigError``."""

    def __init__(self, name: str, fields: list[Field]):
        errors = [f"{field.name}: {field.fault}" for field in fields if field.fault]
        self.fields = {field.name: field for field in fields if field.name}
        if not name or not fields or len(self.fields) != len(fields):
            errors.append("a collection needs a name and fields with distinct names")
        if errors:
            raise ConfigError(f"collection {name!r} is faulty: {'; '.join(errors)}")
        self.primary_key = next(
            (field.name for field in fields if field.is_primary), None
        )
        super().__init__(
            name,
            ", ".join(f"{quoted(field.name)} {field.stored_type}" for field in fields),
            auto_key=next((field.name for field in fields if field.auto_id), None),
            by_video=any(
                (field.name, field.stored_type) == ("video_path", "string")
                for field in fields
            ),
        )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Collection:
        fields = [Field.from_mapping(field) for field in config.get("fields") or ()]
        return cls(config.get("name"), fields)

    @cached_property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    column.name,
                    column.dataType,
                    True,
                    self.fields[column.name].attributes,
                )
                for column in StructType.fromDDL(self.columns)
            ]
        )

    @property
    def supplied_fields(self) -> list[Field]:
        """The fields that a writer has to supply, in declared order."""
        return [field for field in self.fields.values() if not field.auto_id]

    @property
    def json_fields(self) -> list[str]:
        return [name for name, field in self.fields.items() if field.dtype == "JSON"]

    @property
    def wire_columns(self) -> str:
        """The DDL schema for reading from and writing to an external store, with JSON as text."""
        types = {name: field.stored_type for name, field in self.fields.items()}
        types |= dict.fromkeys(self.json_fields, "string")
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in types.items()
        )

    def conversions(self) -> dict[str, Column]:
        half_precision_fields = (
            field
            for field in self.fields.values()
            if field.dtype in HALF_PRECISION_FORMATS
        )
        return {
            field.name: quantize_vector(
                quoted(field.name), HALF_PRECISION_FORMATS[field.dtype]
            )
            for field in half_precision_fields
        }

    def violation(self) -> Column:
        """Return an error message column naming a row's first invalid field, or null if valid."""
        return F.coalesce(
            *(
                F.when(
                    ~field.admits(F.col(quoted(field.name))),
                    f"value does not fit {field}",
                )
                for field in self.supplied_fields
            )
        )
