"""A transactional database of Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory under ``data/``. A small versioned manifest under
``commits/`` then lists the Parquet paths of each table, and readers use the latest manifest. A job
that fails midway therefore exposes no partial writes, and features are committed atomically with
the ledger entries that mark them complete. Files are never modified or deleted, and only the
latest commit is required. A database supports a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import accumulate
from pathlib import PurePosixPath
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framevec.errors import ConcurrentWriteError, ConfigError, SchemaMismatchError
from framevec.files import SharedFolder, escape_glob, path_of_uri
from framevec.operators.skew import LookupTable, highest
from framevec.schema import Collection, Field, Table, quoted
from framevec.sinks import layout
from framevec.sinks.layout import BUCKET_COLUMN, ROUTE_COLUMN

# Column that holds each row's source file path in the result of ``read_near``.
FILE = "_file"
MAX_KEY = 2**63 - 1
SMALL_FILE_BYTES = 16 << 20


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch within a stream, so that replays can be detected."""

    stream_id: str
    number: int


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _replace_path_prefix(
    tables: dict[str, dict], old: str, new: str
) -> dict[str, dict]:
    """Replace the prefix of all paths. Commits use relative paths so a database can be moved."""

    def rebase(path: str) -> str:
        return new + path.removeprefix(old) if path.startswith(old) else path

    return {
        name: entry | {"paths": list(map(rebase, entry["paths"]))}
        for name, entry in tables.items()
    }


def _path_with_ancestors(path: str) -> list[str]:
    """Return a path's ancestor directories from the root down, followed by the path itself."""
    return list(accumulate(path.split("/"), "{}/{}".format))


def _with_file_path(rows: DataFrame) -> DataFrame:
    return rows.withColumn(FILE, F.col("_metadata.file_path"))


def _collect_file_paths(rows: DataFrame) -> list[str]:
    """Collect the distinct source file paths. The result is bounded by Spark's own file listing."""
    return sorted(path_of_uri(uri) for (uri,) in rows.select(FILE).distinct().collect())


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


class Snapshot:
    """A read-only view of a database's tables as of its latest commit."""

    def __init__(
        self, spark: SparkSession, folder: SharedFolder, version: int, n_buckets: int
    ):
        self.spark = spark
        self._folder = folder
        self.version = version
        self.n_buckets = n_buckets
        self._tables: dict[str, dict] = {}
        self._batches: dict[str, int] = {}
        # Key-value job metadata (small JSON values). Changes are committed with the transaction.
        self.memos: dict[str, Any] = {}
        if self.version:
            commit = json.loads(folder.read(_commit_path(self.version)))
            self._tables = _replace_path_prefix(
                commit["tables"], "./", f"{folder.path}/"
            )
            self._batches = commit["batches"]
            self.memos = commit.get("memos", {})
            self.n_buckets = commit.get("n_buckets", n_buckets)

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise ConfigError(f"there is no table {name!r} in {self._folder.path}")
        return self._tables[name]

    @property
    def table_names(self) -> list[str]:
        return [name for name, entry in self._tables.items() if not entry.get("is_pin")]

    def has_table(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def collection(self, name: str) -> Collection:
        """Reconstruct a collection's definition from its stored schema."""
        return Collection(
            name,
            [Field(column.name, **column.metadata) for column in self.schema(name)],
        )

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet files and directories, for readers that do not use Spark."""
        return list(self._entry(name)["paths"])

    def all_paths(self) -> set[str]:
        return {path for entry in self._tables.values() for path in entry["paths"]}

    def read(self, name: str, among: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the paths in ``among``."""
        paths = self.paths(name) if among is None else among
        return layout.read_files(self.spark, self.schema(name), paths)

    def next_key(self, table: Table) -> int:
        """Return a lower bound for future auto-generated keys, greater than all existing ones."""
        return self._entry(table.name)["next_key"]

    def made_all_keys(self, collection: Collection, since: int) -> bool:
        """Check if all keys added after version ``since`` are auto-generated, hence increasing."""
        is_auto_generated = collection.auto_key == collection.primary_key
        return (
            is_auto_generated
            and self._entry(collection.name).get("adopted_in", 0) <= since
        )

    def has_batch(self, batch: MicroBatchId) -> bool:
        return batch.number <= self._batches.get(batch.stream_id, -1)

    def lookup(self, keys: DataFrame, on: Sequence[str] | None = None) -> LookupTable:
        """Build a lookup table from ``keys``, with bucket and min/max stats for ``video_path``."""
        if dict(keys.dtypes).get("video_path") != "string":
            return LookupTable(keys, on)
        buckets = F.collect_set(layout.hash_range_index(self.n_buckets))
        return LookupTable(
            keys, on, buckets=buckets, low=F.min("video_path"), high=F.max("video_path")
        )

    def read_near(
        self, name: str, keys: LookupTable, among: Sequence[str] | None = None
    ) -> DataFrame:
        """Read candidate rows for a :meth:`lookup` using bucket pruning, with a ``_file`` column.

        Attached files are not bucketed, so they are all scanned until a compaction rewrites them.
        """
        paths = [] if keys.is_empty else self.paths(name) if among is None else among
        buckets, bucketed_paths = keys.measured.get("buckets"), set()
        if buckets and self._entry(name).get("by_video"):
            bucketed_paths = {
                path for path in paths if layout.is_partitioned(self._folder.path, path)
            }
        scans = [
            self.read(name, [path for path in paths if path not in bucketed_paths])
        ]
        if bucketed_paths:
            pruned_df = layout.read_buckets(
                self.spark, self.schema(name), sorted(bucketed_paths), buckets
            )
            scans = (
                [pruned_df, *scans] if len(bucketed_paths) < len(paths) else [pruned_df]
            )
        if not paths:
            return scans[0].withColumn(FILE, F.lit(""))
        return reduce(DataFrame.union, map(_with_file_path, scans))

    def files_matching(
        self, name: str, keys: LookupTable, among: Sequence[str] | None = None
    ) -> list[str]:
        """Find files with matching rows, optionally within ``among``. Reads only key columns."""
        if keys.is_empty or not (self.paths(name) if among is None else among):
            return []
        candidates_df = self.read_near(name, keys, among).select(
            *map(quoted, keys.on), FILE
        )
        if "video_path" in keys.on and keys.measured.get("high"):
            # Predicate pushdown lets Spark skip row groups within each file.
            in_range = F.col("video_path").between(
                keys.measured["low"], keys.measured["high"]
            )
            candidates_df = candidates_df.where(in_range)
        matched_df = keys.join(
            candidates_df if keys.is_small else candidates_df.distinct(), "left_semi"
        )
        return _collect_file_paths(matched_df)

    def read_matching(self, name: str, keys: LookupTable) -> DataFrame:
        """Read the rows matching ``keys``. For files without a match, only key columns are read."""
        return keys.join(self.read(name, self.files_matching(name, keys)), "left_semi")


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads include the transaction's own pending writes."""

    def create(self, table: Table) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        declared_schema = table.schema.jsonValue()
        if table.name not in self._tables:
            defaults = {"paths": [], "next_key": 1}
            self._tables[table.name] = {
                "schema": declared_schema,
                "by_video": table.by_video,
                **defaults,
            }
            return True
        if self._tables[table.name]["schema"] != declared_schema:
            raise SchemaMismatchError(
                f"{table.name!r} exists and differs from its declaration"
            )
        return False

    def attach(self, table: Table, path: str) -> None:
        """Create a table as a writable shallow clone of existing Parquet data.

        The files are referenced rather than copied, which is safe because no job modifies a file.
        """
        actual_schema = self.spark.read.parquet(
            escape_glob(path), recursiveFileLookup=True
        ).schema
        if _column_types(actual_schema) != _column_types(table.schema):
            raise SchemaMismatchError(
                f"{path} holds {actual_schema.simpleString()}, but {table.name!r} is declared as "
                f"{table.schema.simpleString()}"
            )
        if not self.create(table):
            raise ConfigError(f"{table.name!r} exists already")
        entry = self._entry(table.name)
        entry["paths"] = [SharedFolder(self.spark, path).path]
        if table.auto_key:
            entry["next_key"] = (
                max(highest(self.read(table.name), table.auto_key) or 0, 0) + 1
            )

    def pin(self, name: str, pin_name: str) -> None:
        """Save a zero-copy snapshot of a table's current rows, readable as ``pin_name``."""
        pinned_entry = {
            "schema": self._entry(name)["schema"],
            "paths": self.paths(name),
        }
        self._tables[pin_name] = pinned_entry | {"is_pin": True}

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as stored, including auto-generated keys."""
        return self.append_routed(
            [table], rows.withColumn(ROUTE_COLUMN, F.lit(table.name))
        )

    def append_routed(
        self, tables: Sequence[Table], rows: DataFrame, staging: Sequence[Table] = ()
    ) -> DataFrame:
        """Append each row to the table named in its ``route`` column, in a single pass.

        Returns all written rows with their ``route``. Rows can also be routed to ``staging``
        tables, which are not registered in the database and only appear in the returned DataFrame.

        An auto-generated key is the table's next key plus ``monotonically_increasing_id()``. Spark
        commits only one attempt per task, so keys are unique even if executors are lost.
        """
        for table in tables:
            self.create(table)
        observation = Observation()
        numbered_df = rows.withColumn("_number", F.monotonically_increasing_id())
        numbered_df = numbered_df.observe(
            observation, F.expr("max(_number) AS highest")
        )
        routed_df = self._as_stored(numbered_df, [*tables, *staging])
        write_dir = layout.new_write_path()
        path = f"{self._folder.path}/{write_dir}"
        bucket = self._bucket([table.name for table in tables])
        layout.write_partitions(routed_df.withColumn(BUCKET_COLUMN, bucket), path)
        for table in tables:
            if self._folder.exists(f"{write_dir}/{ROUTE_COLUMN}={table.name}"):
                entry = self._entry(table.name)
                entry["paths"].append(f"{path}/{ROUTE_COLUMN}={table.name}")
                if table.auto_key:
                    entry["next_key"] += observation.get["highest"] + 1
                    if entry["next_key"] > MAX_KEY:
                        raise OverflowError(
                            f"{table.name!r} has run out of 64-bit keys"
                        )
        return (
            self.spark.read.schema(routed_df.schema)
            .parquet(escape_glob(path))
            .drop(BUCKET_COLUMN)
        )

    def _bucket(self, table_names: Sequence[str]) -> Column:
        """Build the bucket expression for rows routed to these tables. Log tables use bucket 0."""
        bucketed_tables = [
            name for name in table_names if self._entry(name).get("by_video")
        ]
        if not bucketed_tables:
            return F.lit(0)
        return F.when(
            F.col(ROUTE_COLUMN).isin(bucketed_tables),
            layout.hash_range_index(self.n_buckets),
        ).otherwise(0)

    def _as_stored(self, rows: DataFrame, tables: Sequence[Table]) -> DataFrame:
        """Cast rows to the merged schema of ``tables``. Columns a row's table lacks are null."""
        when_clauses: dict[str, str] = {}
        column_types: dict[str, str] = {}
        for table in tables:
            for name, stored_type in _column_types(table.schema).items():
                if column_types.setdefault(name, stored_type) != stored_type:
                    raise ConfigError(
                        f"tables written together must agree on the type of {name!r}"
                    )
                value = quoted(name)
                if name == table.auto_key:
                    value = f"_number + {self.next_key(table)}"
                clause = f"WHEN '{table.name}' THEN CAST({value} AS {stored_type})"
                when_clauses[name] = f"{when_clauses.get(name, '')} {clause}"
        select_exprs = (
            f"CASE {ROUTE_COLUMN} {cases} END AS {quoted(name)}"
            for name, cases in when_clauses.items()
        )
        rows = rows.selectExpr(ROUTE_COLUMN, *select_exprs)
        for table in tables:
            for name, value in table.conversions().items():
                converted = F.when(F.col(ROUTE_COLUMN) == table.name, value)
                rows = rows.withColumn(name, F.coalesce(converted, quoted(name)))
        return rows

    def adopt(self, table: Table, rows: DataFrame) -> None:
        """Append rows with their existing keys, and advance the auto-key sequence past them."""
        self.create(table)
        entry = self._entry(table.name)
        observation = Observation()
        key = F.col(quoted(table.auto_key)) if table.auto_key else F.lit(0)
        paths = self._write_unchanged(
            table.name, rows.observe(observation, F.max(key).alias("last"))
        )
        if paths:
            entry["paths"] += paths
            entry["next_key"] = max(entry["next_key"], observation.get["last"] + 1)
            entry["adopted_in"] = self.version + 1

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, preserving their keys."""
        self._entry(name)["paths"] = self._write_unchanged(name, rows)

    def put(self, table: Table, rows: pa.Table) -> None:
        """Overwrite a table with a small local Arrow table, such as a model's parameters."""
        if table.by_video:
            raise ConfigError(
                f"{table.name!r} is kept in buckets, which only Spark can write"
            )
        self.create(table)
        buffer = pa.BufferOutputStream()
        pq.write_table(rows.cast(to_arrow_schema(table.schema)), buffer)
        file = f"{layout.new_write_path()}/{ROUTE_COLUMN}={table.name}/{BUCKET_COLUMN}=0/part-0.parquet"
        self._folder.publish(file, buffer.getvalue().to_pybytes())
        self._entry(table.name)["paths"] = [f"{self._folder.path}/{file}"]

    def delete(
        self, name: str, keys: DataFrame, among: Sequence[str] | None = None
    ) -> list[str]:
        """Delete the rows matching ``keys``, optionally only within the paths in ``among``.

        Only files that contain matching rows are rewritten (copy-on-write). Returns the paths that
        hold the remaining rows of the searched paths, for use as ``among`` in a later call.
        """
        among = self.paths(name) if among is None else list(among)
        if not among:
            return among
        delete_keys = self.lookup(keys)
        if not delete_keys.is_small:
            delete_keys = self.lookup(delete_keys.facts.distinct())
        affected_files = self.files_matching(name, delete_keys, among)
        if not affected_files:
            return among
        retained_df = delete_keys.join(
            _with_file_path(self.read(name, affected_files)), "left_anti"
        )
        if not delete_keys.is_small:
            # The join shuffled the rows. Recluster by source file so later deletes touch few files.
            retained_df = retained_df.hint("rebalance", FILE).sortWithinPartitions(
                delete_keys.on
            )
        return [
            *self._without(name, among, affected_files),
            *self._swap_files(name, affected_files, retained_df),
        ]

    def upsert(self, table: Table, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Append ``rows`` and delete the existing rows that match them on ``key_columns``."""
        existing_paths = self.paths(table.name)
        self.delete(
            table.name,
            self.append(table, rows).select(*key_columns),
            among=existing_paths,
        )

    def merge_small_files(self, name: str) -> None:
        """Compact the small files left by frequent commits, without changing any rows."""
        if len(self.paths(name)) < 2:
            return
        small_files_df = self.read(name).where(
            F.col("_metadata.file_size") < SMALL_FILE_BYTES
        )
        small_files = _collect_file_paths(_with_file_path(small_files_df))
        if len(small_files) > 1:
            self._swap_files(name, small_files, self.read(name, small_files))

    def _write_unchanged(self, name: str, rows: DataFrame) -> list[str]:
        """Write rows as is. Return a list with the output directory, empty if there are no rows."""
        write_dir = layout.new_write_path()
        routed_df = rows.select(
            *map(quoted, self.schema(name).names), F.lit(name).alias(ROUTE_COLUMN)
        )
        bucketed_df = routed_df.withColumn(BUCKET_COLUMN, self._bucket([name]))
        layout.write_partitions(bucketed_df, f"{self._folder.path}/{write_dir}")
        table_dir = f"{write_dir}/{ROUTE_COLUMN}={name}"
        return (
            [f"{self._folder.path}/{table_dir}"]
            if self._folder.exists(table_dir)
            else []
        )

    def _swap_files(
        self, name: str, files: Sequence[str], rows: DataFrame
    ) -> list[str]:
        """Replace ``files`` in a table with ``rows``, and return the newly written paths."""
        new_paths = self._write_unchanged(name, rows)
        self._entry(name)["paths"] = [
            *self._without(name, self.paths(name), files),
            *new_paths,
        ]
        return new_paths

    def _without(
        self, name: str, paths: Sequence[str], files: Sequence[str]
    ) -> list[str]:
        """Exclude ``files`` from ``paths``, expanding affected directories to their other paths."""
        affected = {
            ancestor for file in files for ancestor in _path_with_ancestors(file)
        }
        affected_dirs_df = self.read(
            name, sorted(affected.intersection(paths).difference(files))
        )
        siblings = set(map(path_of_uri, affected_dirs_df.inputFiles())) - affected
        intact_paths = {
            next(p for p in _path_with_ancestors(file) if p not in affected)
            for file in siblings
        }
        return [
            *(path for path in paths if path not in affected),
            *sorted(intact_paths),
        ]

    def commit(self, batch: MicroBatchId | None = None) -> None:
        if batch:
            self._batches[batch.stream_id] = batch.number
        tables = _replace_path_prefix(self._tables, f"{self._folder.path}/", "./")
        state = {
            "batches": self._batches,
            "memos": self.memos,
            "n_buckets": self.n_buckets,
        }
        manifest = json.dumps({"tables": tables, **state})
        try:
            self._folder.publish(_commit_path(self.version + 1), manifest.encode())
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job wrote to {self._folder.path}"
            ) from error
        self.version += 1


class Database:
    """A set of tables under one root directory. Opening or reading it creates no files.

    Tables that are updated per video are partitioned into ``n_buckets`` buckets. The bucket count
    is fixed by the first commit, and by default is derived from the cluster size.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        if n_buckets is not None and n_buckets < 1:
            raise ConfigError("a database needs at least one bucket")
        self.spark = spark
        self._n_buckets = n_buckets or layout.default_bucket_count(spark)
        self._folder = SharedFolder(spark, path)
        self.path = self._folder.path
        self._version = 0

    def _newest_version(self) -> int:
        """Return the latest version. Lists commits once, then only probes subsequent versions."""
        if not self._folder.exists(_commit_path(self._version)):
            self._version = int(
                PurePosixPath(next(self._folder.glob("commits/*.json"), "0")).stem
            )
        while self._folder.exists(_commit_path(self._version + 1)):
            self._version += 1
        return self._version

    def snapshot(self) -> Snapshot:
        return Snapshot(
            self.spark, self._folder, self._newest_version(), self._n_buckets
        )

    def _begin(self) -> Transaction:
        return Transaction(
            self.spark, self._folder, self._newest_version(), self._n_buckets
        )

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(name)

    def unused_files(self) -> list[str]:
        """List data files that no table or pin references. Safe to delete when no job is active."""
        referenced_paths = self.snapshot().all_paths()
        files = self._folder.glob("data/*/*/*/*.parquet")
        return [
            file
            for file in files
            if referenced_paths.isdisjoint(_path_with_ancestors(file))
        ]

    def create(self, *tables: Table) -> None:
        """Create any missing tables. Existing tables are unchanged but must match the schema."""
        transaction = self._begin()
        if any([transaction.create(table) for table in tables]):
            transaction.commit()

    @contextmanager
    def transaction(self, batch: MicroBatchId | None = None) -> Iterator[Transaction]:
        """Yield a transaction. If the block succeeds, commit it and mark ``batch`` as processed."""
        transaction = self._begin()
        yield transaction
        transaction.commit(batch)
