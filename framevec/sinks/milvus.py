"""Milvus client backed by ``pymilvus``."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from typing import Any

import numpy as np
import pyarrow as pa

from framevec.batches import Batches
from framevec.errors import ConfigError, SchemaMismatchError
from framevec.schema import Collection, Field

ROWS_PER_PART = 200_000


class MilvusClient:
    """Client for a Milvus server. Collections must be loaded before they are previewed or read."""

    def __init__(self, options: Mapping[str, Any]):
        import pymilvus

        self._library = pymilvus
        host = options.get("host", "127.0.0.1")
        port = options.get("port", 19530)
        self._connection = pymilvus.MilvusClient(
            uri=options.get("uri", f"http://{host}:{port}")
        )

    def ensure_collection(self, collection: Collection, auto_id: bool = False) -> bool:
        if self._connection.has_collection(collection.name):
            description = self._connection.describe_collection(collection.name)
            self._check_fields(collection, description["fields"])
            return bool(description.get("auto_id"))
        schema = self._connection.create_schema(auto_id=auto_id)
        for name, field in collection.fields.items():
            params = {
                key: value
                for key, value in field.attributes.items()
                if key != "auto_id"
            }
            for key in {"dtype", "element_type"} & params.keys():
                params[key] = self._library.DataType[params[key]]
            schema.add_field(name, params.pop("dtype"), **params)
        self._connection.create_collection(collection.name, schema=schema)
        return auto_id

    def _check_fields(
        self, collection: Collection, server_fields: Iterable[Mapping]
    ) -> None:
        def get_sizes(params: Mapping) -> list[int]:
            return [int(params.get(key) or 0) for key in ("dim", "max_length")]

        actual = {
            f["name"]: (f["type"], get_sizes(f.get("params", {})))
            for f in server_fields
        }
        expected = {
            name: (self._library.DataType[field.dtype], get_sizes(field.attributes))
            for name, field in collection.fields.items()
        }
        if actual != expected:
            raise SchemaMismatchError(f"{collection.name!r} exists with other fields")

    def collection_id(self, collection: Collection) -> str:
        return str(
            self._connection.describe_collection(collection.name)["collection_id"]
        )

    def is_unused(self, collection: Collection) -> bool:
        # The server's row count includes only flushed rows.
        if not self._n_flushed(collection):
            self._connection.flush(collection.name)
        return not self._n_flushed(collection)

    def _n_flushed(self, collection: Collection) -> int:
        return int(self._connection.get_collection_stats(collection.name)["row_count"])

    def upsert(self, collection: Collection, batch_id: str, rows: pa.Table) -> None:
        self._connection.upsert(
            collection.name,
            _convert_rows(_to_transport_value, collection, rows.to_pylist()),
        )

    def insert(self, collection: Collection, batch_id: str, rows: pa.Table) -> None:
        self._connection.insert(
            collection.name,
            _convert_rows(_to_transport_value, collection, rows.to_pylist()),
        )

    def delete(self, collection: Collection, batch_id: str, keys: pa.Table) -> None:
        self._connection.delete(
            collection.name, ids=keys[collection.primary_key].to_pylist()
        )

    def preview(self, collection: Collection, limit: int) -> list[dict]:
        rows = self._connection.query(
            collection.name, filter="", output_fields=["*"], limit=limit
        )
        return list(rows)

    def parts(self, collection: Collection) -> Iterator[str]:
        """Yield primary key range filters, bisecting ranges that exceed ``ROWS_PER_PART`` rows."""
        key = collection.fields[collection.primary_key]
        if not key.integer_limit:
            raise ConfigError(
                f"{collection.name!r} needs an integer key to be read in parts"
            )
        ranges = [(-key.integer_limit, key.integer_limit - 1)]
        while ranges:
            low, high = ranges.pop()
            predicate = f"{key.name} <= {high}"
            if low > -key.integer_limit:
                predicate += f" and {key.name} >= {low}"
            (result,) = self._connection.query(
                collection.name, predicate, output_fields=["count(*)"]
            )
            if result["count(*)"] > ROWS_PER_PART and low < high:
                middle = (low + high) // 2
                ranges += (middle + 1, high), (low, middle)
            elif result["count(*)"]:
                yield predicate

    def read(
        self, collection: Collection, part: str, schema: pa.Schema, page_size: int
    ) -> Batches:
        pages = self._connection.query_iterator(
            collection.name,
            batch_size=page_size,
            filter=part,
            output_fields=schema.names,
        )
        with closing(pages):
            while rows := pages.next():
                yield pa.RecordBatch.from_pylist(
                    _convert_rows(_as_stored, collection, rows), schema
                )

    def close(self) -> None:
        self._connection.close()


def _convert_rows(
    convert: Callable[[Field, Any], Any],
    collection: Collection,
    rows: Iterable[Mapping],
) -> list[dict]:
    fields = collection.fields
    return [
        {name: convert(fields[name], value) for name, value in row.items()}
        for row in rows
    ]


def _to_transport_value(field: Field, value: Any) -> Any:
    match field.dtype:
        case "JSON":
            return json.loads(value)
        case "SPARSE_FLOAT_VECTOR":
            return dict(value)
        case "FLOAT16_VECTOR":
            return np.array(value, "<f2").tobytes()
        case "BFLOAT16_VECTOR":
            return np.array(value, "<f4").view("<u2")[1::2].tobytes()
    return value


def _as_stored(field: Field, value: Any) -> Any:
    match field.dtype, value:
        case "JSON", _:
            return json.dumps(value, separators=(",", ":"))
        case _, [bytes() as packed]:
            # Byte-packed vectors are returned wrapped in a single-element list.
            return _as_stored(field, packed)
        case "SPARSE_FLOAT_VECTOR", _:
            return sorted(value.items())
        case "FLOAT16_VECTOR", _:
            return np.frombuffer(value, "<f2").tolist()
        case "BFLOAT16_VECTOR", _:
            return (
                (np.frombuffer(value, "<u2").astype(np.uint32) << 16)
                .view("f4")
                .tolist()
            )
    return value
