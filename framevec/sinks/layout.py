"""Parquet file layout of a database, partitioned to support Spark partition pruning.

    data/write_id=<name>/route=<table>/video_bucket=<number>/part-*.parquet

Videos are bucketed by hash range of their path. Ingestion assigns waves using the same hash, so
each wave writes to only a few buckets and scans only those buckets for rows to replace.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from framevec.files import escape_glob
from framevec.session import settings, task_slots

# Column holding each row's target table in a routed write.
ROUTE_COLUMN = "route"
BUCKET_COLUMN = "video_bucket"
# A write task keeps one file open per table and bucket. Above this limit, it falls back to sorting.
MAX_OPEN_FILES = 72
SLOTS_PER_BUCKET = 4
MAX_DEFAULT_BUCKETS = 32

_WRITE_ID_COLUMN = "write_id"
_PARQUET_OPTIONS = {
    "maxRecordsPerFile": "250000",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def hash_range_index(n_ranges: int) -> Column:
    """Map ``video_path`` to the index of one of ``n_ranges`` equal-width hash ranges."""
    return F.expr(f"int(((xxhash64(video_path) >>> 33) * {n_ranges:d}) >> 31)")


def default_bucket_count(spark: SparkSession) -> int:
    """Scale the bucket count with cluster size, since each task may write a file per bucket."""
    return min(MAX_DEFAULT_BUCKETS, max(2, task_slots(spark) // SLOTS_PER_BUCKET))


def new_write_path() -> str:
    """Return a unique output directory for a write, relative to the database root."""
    return f"data/{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"


def is_partitioned(database_path: str, path: str) -> bool:
    """Return whether a path uses the partitioned layout. Attached external files do not."""
    return path.startswith(f"{database_path}/data/{_WRITE_ID_COLUMN}=")


def write_partitions(df: DataFrame, path: str) -> None:
    """Write Parquet tuned for vectors to a new directory, partitioned by route and bucket."""
    writer = df.write.options(**_PARQUET_OPTIONS)
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            # Vector elements compress faster without dictionary encoding and are never filtered on.
            for option in ("enable.dictionary", "column.statistics.enabled"):
                writer.option(f"parquet.{option}#{field.name}.list.element", "false")
        if re.search("binary|array<array", field.dataType.simpleString()):
            # By default, page size is first checked after 100 rows, which is too late for large rows.
            writer.option("parquet.page.size.row.check.min", 1)
            writer.option("parquet.page.size.row.check.max", 16)
    with settings(
        df.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)},
    ):
        writer.parquet(path, partitionBy=[ROUTE_COLUMN, BUCKET_COLUMN])


def read_files(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Recursively read all Parquet files under ``paths``, without partition discovery."""
    if not paths:
        return (
            spark.range(0).select(F.inline(F.array(F.lit(None).cast(schema)))).limit(0)
        )
    return spark.read.schema(schema).parquet(
        *map(escape_glob, paths), recursiveFileLookup=True
    )


def read_buckets(
    spark: SparkSession,
    schema: StructType,
    paths: Sequence[str],
    buckets: Sequence[int],
) -> DataFrame:
    """Read the given buckets from partitioned paths. Partition pruning skips all other buckets."""
    partition_schema = StructType.fromDDL(
        f"{_WRITE_ID_COLUMN} STRING, {ROUTE_COLUMN} STRING, {BUCKET_COLUMN} INT"
    )
    reader = spark.read.schema(StructType([*schema, *partition_schema]))
    reader = reader.option("basePath", paths[0].rpartition(f"/{_WRITE_ID_COLUMN}=")[0])
    df = reader.parquet(*map(escape_glob, paths))
    return df.where(F.col(BUCKET_COLUMN).isin(list(buckets))).drop(
        *partition_schema.names
    )
