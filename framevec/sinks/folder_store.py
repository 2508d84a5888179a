"""A vector store backed by a shared folder, for exporting vectors without a server."""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framevec.batches import Batches, extend_batch, map_batches
from framevec.errors import ConfigError, SchemaMismatchError
from framevec.files import escape_glob
from framevec.operators.skew import spread
from framevec.operators.versions import latest_per_key, deduplicate_wide_rows
from framevec.schema import Collection, quoted
from framevec.session import cut_and_measure, shuffle_width
from framevec.sources.folder import iter_folder_entries, open_file_system

KEYS_PER_BLOCK = 1 << 32
# Approximate limit on the number of batches that one join task sorts, regardless of store size.
BATCHES_PER_TASK = 50

_FILE_NAMES_SCHEMA = pa.schema({"name": pa.string()})
_PAGE_ROWS = 1000
# Suffix of files whose keys were generated by the store.
_INSERTED_FILE_SUFFIX = "-inserted.parquet"


def _get_field_attributes(collection: Collection) -> dict:
    return {name: field.attributes for name, field in collection.fields.items()}


class FolderClient:
    """Writes one file per batch, with last-write-wins semantics per key.

    Deletes are written as tombstones, which have no ``batch_id``. A collection that generates its
    own keys has a ``_keys`` directory, where each client reserves a block of keys above all
    previously reserved blocks.
    """

    def __init__(self, options: Mapping[str, Any]):
        if "path" not in options:
            raise ConfigError("a folder sink needs a path")
        self._system, self._root = open_file_system(options["path"])
        self._unused_keys: dict[str, range] = {}

    def ensure_collection(
        self, collection: Collection, generates_keys: bool = False
    ) -> bool:
        if not self._has(collection, "_schema.json"):
            self._system.create_dir(self._path(collection))
            if generates_keys:
                self.make_keys_above(collection, 0)
            with self._system.open_output_stream(
                self._path(collection, "_schema.json")
            ) as file:
                file.write(json.dumps(_get_field_attributes(collection)).encode())
        self._check_declaration(collection)
        if not self._has(collection, "_id"):
            with self._system.open_output_stream(self._path(collection, "_id")) as file:
                file.write(uuid.uuid4().hex.encode())
        return self._has(collection, "_keys")

    def collection_id(self, collection: Collection) -> str:
        self._check_declaration(collection)
        if not self._has(collection, "_id"):
            return self._root
        with self._system.open_input_stream(self._path(collection, "_id")) as file:
            return file.read().decode()

    def is_unused(self, collection: Collection) -> bool:
        return next(self.parts(collection), None) is None

    def make_keys_above(self, collection: Collection, highest: int) -> None:
        """Enable key generation for a collection, starting above the existing key ``highest``."""
        self._claim(collection, highest // KEYS_PER_BLOCK)

    def upsert(self, collection: Collection, batch_id: str, rows: pa.Table) -> None:
        if self._has(collection, "_keys"):
            raise SchemaMismatchError(
                f"{collection.name!r} refuses rows that bring a key"
            )
        self._add_file(collection, rows, batch_id=batch_id)

    def insert(self, collection: Collection, batch_id: str, rows: pa.Table) -> None:
        if collection.primary_key in rows.column_names:
            raise SchemaMismatchError(
                f"{collection.name!r} refuses rows that bring a key"
            )
        free_keys = self._unused_keys.get(collection.name, range(0))
        if len(free_keys) < len(rows):
            free_keys = self._claim_next_block(collection)
        self._unused_keys[collection.name] = free_keys[len(rows) :]
        keyed_rows = rows.append_column(
            collection.primary_key, pa.array(free_keys[: len(rows)], "int64")
        )
        self._add_file(collection, keyed_rows, _INSERTED_FILE_SUFFIX, batch_id=batch_id)

    def delete(self, collection: Collection, batch_id: str, keys: pa.Table) -> None:
        self._add_file(collection, keys)

    def preview(self, collection: Collection, limit: int) -> list[dict]:
        self._check_declaration(collection)
        return _read_latest_rows(SparkSession.active(), self, collection, limit)

    def parts(self, collection: Collection) -> Iterator[str]:
        self._check_declaration(collection)
        entries = iter_folder_entries(self._system, self._path(collection))
        names = (entry["path"].rpartition("/")[2] for entry in entries)
        return (name for name in names if not name.startswith("_"))

    def read(
        self, collection: Collection, part: str, schema: pa.Schema, page_size: int
    ) -> Batches:
        changelog_schema = pa.schema(
            [*schema, ("_arrival", pa.int64()), ("_is_deleted", pa.bool_())]
        )
        for batch in self._read_file(collection, part).to_batches(page_size):
            is_deleted = "batch_id" not in batch.column_names
            yield extend_batch(
                batch,
                changelog_schema,
                _arrival=batch["arrival"],
                _is_deleted=is_deleted,
            )

    def close(self) -> None:
        """Do nothing, as a folder store has no connection to close."""

    def _path(self, collection: Collection, *names: str) -> str:
        return "/".join([self._root, collection.name, *names])

    def _has(self, collection: Collection, name: str) -> bool:
        return (
            self._system.get_file_info(self._path(collection, name)).type
            != fs.FileType.NotFound
        )

    def _names(self, collection: Collection, *folder: str) -> list[str]:
        entries = self._system.get_file_info(
            fs.FileSelector(self._path(collection, *folder))
        )
        return [entry.base_name for entry in entries]

    def _check_declaration(self, collection: Collection) -> None:
        if not self._has(collection, "_schema.json"):
            raise ConfigError(f"the store at {self._root} has no {collection.name!r}")
        with self._system.open_input_stream(
            self._path(collection, "_schema.json")
        ) as file:
            if json.loads(file.read()) != _get_field_attributes(collection):
                raise SchemaMismatchError(
                    f"{collection.name!r} exists with other fields"
                )

    def _claim(self, collection: Collection, block: int) -> bool:
        """Try to reserve a key block by creating a marker and checking that it is the only one.

        At most one of several concurrent clients succeeds.
        """
        self._system.create_dir(
            self._path(collection, "_keys", str(block), uuid.uuid4().hex)
        )
        return len(self._names(collection, "_keys", str(block))) == 1

    def _claim_next_block(self, collection: Collection) -> range:
        while True:
            block = max(map(int, self._names(collection, "_keys"))) + 1
            if self._claim(collection, block):
                return range(block * KEYS_PER_BLOCK, (block + 1) * KEYS_PER_BLOCK)

    def _read_file(self, collection: Collection, name: str) -> pa.Table:
        with pq.ParquetFile(
            self._path(collection, name), filesystem=self._system
        ) as file:
            return file.read(use_threads=False)

    def _add_file(
        self,
        collection: Collection,
        rows: pa.Table,
        suffix: str = ".parquet",
        **constants: str,
    ) -> None:
        arrival_ns = time.time_ns()
        for column, value in {**constants, "arrival": arrival_ns}.items():
            rows = rows.append_column(column, pa.repeat(value, len(rows)))
        name = f"{arrival_ns}-{uuid.uuid4().hex}{suffix}"
        temp_path = self._path(collection, f"_{name}")
        pq.write_table(rows, temp_path, filesystem=self._system, use_dictionary=False)
        self._system.move(temp_path, self._path(collection, name))


def _read_latest_rows(
    spark: SparkSession, client: FolderClient, collection: Collection, limit: int
) -> list[dict]:
    """Return up to ``limit`` live rows, deduplicating ever more recent files on the executors.

    Updates and tombstones are always in a newer file than the row they supersede, so older files
    can be skipped once enough rows are found.
    """
    schema = to_arrow_schema(StructType.fromDDL(collection.wire_columns))
    changelog_schema = pa.schema(
        [*schema, ("_arrival", pa.int64()), ("_is_deleted", pa.bool_())]
    )

    def list_files(_: Batches) -> Batches:
        for names in batched(client.parts(collection), _PAGE_ROWS):
            yield pa.record_batch([list(names)], schema=_FILE_NAMES_SCHEMA)

    def read_files(batches: Batches) -> Batches:
        for batch in batches:
            for name in batch["name"].to_pylist():
                yield from client.read(collection, name, schema, _PAGE_ROWS)

    listing_df = map_batches(
        spark.range(1, numPartitions=1), list_files, _FILE_NAMES_SCHEMA
    )
    files_df, metrics = cut_and_measure(listing_df, n_files=F.count("name"))
    n_files_to_read = 1
    while True:
        recent_files_df = spread(
            files_df.orderBy(F.desc("name")).limit(n_files_to_read), "name"
        )
        changelog_df = map_batches(recent_files_df, read_files, changelog_schema)
        latest_df = latest_per_key(changelog_df, [collection.primary_key], ["_arrival"])
        live_rows = latest_df.where("NOT _is_deleted").limit(limit).toArrow()
        if len(live_rows) == limit or n_files_to_read >= metrics["n_files"]:
            return live_rows.select(schema.names).to_pylist()
        n_files_to_read *= 8


def _get_upserted_or_deleted_keys(changelog_df: DataFrame, key: str) -> DataFrame:
    """Return the upserted or deleted keys. Spark prunes the insert files by file name.

    Store-generated keys are unique, so only a tombstone can repeat the key of an inserted row. Each
    tombstone's key is therefore emitted twice: for itself, and for the row it may have deleted.
    """
    mutations_df = changelog_df.where(
        ~F.col("_metadata.file_name").endswith(_INSERTED_FILE_SUFFIX)
    )
    repeat_count = F.when(F.isnull("batch_id"), 2).otherwise(1)
    return mutations_df.select(
        F.explode(F.array_repeat(quoted(key), repeat_count)).alias(key)
    )


def read_folder_store(
    spark: SparkSession,
    path: str,
    collection: Collection,
    to_join: Sequence[str] | None = None,
) -> DataFrame:
    """Read the latest live row per key from a folder store, with ``batch_id`` and ``batch_rows``.

    Duplicate keys are detected from the keys alone. Rows with unique keys are not shuffled unless
    ``batch_rows`` is used.

    This takes up to three scans and has no benefit before a join on the primary key. For such a
    join, pass the required fields as ``to_join`` to read only those and the key, in a single scan.
    """
    reader = spark.read.schema(
        f"{collection.wire_columns}, batch_id string, arrival bigint"
    )
    changelog_df = reader.parquet(escape_glob(f"{path}/{collection.name}"))
    key = collection.primary_key
    order_by = ["arrival", "batch_id"]
    if to_join is None:
        candidate_keys_df = _get_upserted_or_deleted_keys(changelog_df, key)
        latest_df = deduplicate_wide_rows(
            changelog_df, [key], order_by, suspects=candidate_keys_df
        )
    else:
        unused_columns = set(collection.fields) - {key, *to_join}
        n_tasks = math.ceil(len(changelog_df.inputFiles()) / BATCHES_PER_TASK)
        n_partitions = max(n_tasks, shuffle_width(spark))
        latest_df = deduplicate_wide_rows(
            changelog_df.drop(*unused_columns), [key], order_by, partitions=n_partitions
        )
    latest_df = latest_df.where("batch_id IS NOT NULL")
    batch_rows = F.count("*").over(Window.partitionBy("batch_id")).cast("int")
    return latest_df.drop("arrival").withColumn("batch_rows", batch_rows)
