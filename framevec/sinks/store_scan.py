"""Read-only scan of an external store using parallel clients."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import closing
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framevec.batches import Batches, extend_batch, map_batches
from framevec.errors import ConfigError
from framevec.operators.skew import spread
from framevec.operators.versions import get_current_rows
from framevec.schema import Collection
from framevec.session import cut_lineage
from framevec.sinks.clients import VectorClient, VectorStore

_PARTS_SCHEMA = pa.schema({"part": pa.string()})
_PARTS_PER_BATCH = 10_000
_CHANGE_METADATA_FIELDS = {"_arrival": pa.int64(), "_is_deleted": pa.bool_()}


def scan_store(
    spark: SparkSession,
    store: VectorStore,
    collection: Collection,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the latest row per key in a store's collection, with values in wire format.

    A single task lists the collection's parts, and parallel tasks page through them. ``transform``
    runs in those tasks and may validate values or replace any column except the key. Its output is
    materialized to shared storage, so the store is read only once. Duplicates are detected using
    only the keys, so rows without duplicates are not shuffled.
    """
    if not collection.primary_key:
        raise ConfigError(
            f"{collection.name!r} needs a primary key to be read from a store"
        )
    wire_schema = to_arrow_schema(StructType.fromDDL(collection.wire_columns))
    schema = pa.schema([*wire_schema, *_CHANGE_METADATA_FIELDS.items()])
    seed_df = spark.range(1, numPartitions=1)
    parts_df = map_batches(
        seed_df, partial(_list_parts, store.connect, collection), _PARTS_SCHEMA
    )
    read_fn = partial(
        _read_parts, store.connect, collection, wire_schema, schema, store.batch_size
    )
    version = F.struct(F.zeroifnull("_arrival"), F.monotonically_increasing_id())
    scanned_df = map_batches(spread(parts_df, "part"), read_fn, schema).withColumn(
        "_version", version
    )
    latest_df = get_current_rows(
        cut_lineage(transform(scanned_df)), [collection.primary_key], "_version"
    )
    return latest_df.where("_is_deleted IS NOT TRUE").drop(
        *_CHANGE_METADATA_FIELDS, "_version"
    )


def _list_parts(
    connect: Callable[[], VectorClient], collection: Collection, _: Batches
) -> Batches:
    with closing(connect()) as client:
        for parts in batched(client.parts(collection), _PARTS_PER_BATCH):
            yield pa.record_batch([list(parts)], schema=_PARTS_SCHEMA)


def _read_parts(
    connect: Callable[[], VectorClient],
    collection: Collection,
    columns: pa.Schema,
    schema: pa.Schema,
    page_rows: int,
    parts: Batches,
) -> Batches:
    for batch in parts:
        with closing(connect()) as client:
            for part in batch["part"].to_pylist():
                for page in client.read(collection, part, columns, page_rows):
                    yield extend_batch(page, schema)
