"""Send rows and deletes to an external store in batches, and record a receipt for each batch."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.batches import TIMESTAMP_TYPE, Batches, map_batches
from framevec.schema import Collection, Table
from framevec.sinks.clients import VectorClient, VectorStore, fingerprint
from framevec.sinks.database import Database, Transaction

# Maps each export action to the client method that performs it.
ACTIONS = {
    "upsert": "upsert",
    "insert": "insert",
    "delete": "delete",
    "restored": "upsert",
    "corrected": "upsert",
    "deleted": "delete",
}
# ``keys`` holds the rows' primary keys in the database, and ``version`` is the commit version that
# the store was being synced to. The last three ``ACTIONS`` are used by repairs.
EXPORT_RECEIPTS = Table(
    "export_receipts",
    """collection STRING, version BIGINT, action STRING, batch_id STRING, n_rows INT,
    keys ARRAY<STRING>, delivered_at TIMESTAMP""",
)

_RECEIPT_SCHEMA = pa.schema(
    {
        "batch_id": pa.string(),
        "keys": pa.list_(pa.string()),
        "delivered_at": TIMESTAMP_TYPE,
    }
)


def send(
    transaction: Transaction,
    store: VectorStore,
    collection: Collection,
    version: int,
    action: str,
    rows: DataFrame,
) -> None:
    """Send rows (or keys to delete) to the store, and append the receipts in ``transaction``."""
    transaction.append(
        EXPORT_RECEIPTS, receipts_for(store, collection, version, action, rows)
    )


def receipts_for(
    store: VectorStore,
    collection: Collection,
    version: int,
    action: str,
    rows: DataFrame,
) -> DataFrame:
    """Build a lazy DataFrame of receipts. Evaluating it sends the rows or deletes to the store.

    Runs one task per store writer. Inserts and upserts are only shuffled if there are fewer input
    files than writers.
    """
    if ACTIONS[action] != "delete":
        rows = rows.withColumns(
            {name: F.to_json(name) for name in collection.json_fields}
        )
    if ACTIONS[action] != "delete" and len(rows.inputFiles()) >= store.writers:
        rows = rows.coalesce(store.writers)
    else:
        rows = rows.repartition(store.writers, collection.primary_key)
    deliver = partial(
        _deliver_partition, store.connect, store, collection, ACTIONS[action]
    )
    metadata_columns = {
        "collection": F.lit(collection.name),
        "version": F.lit(version),
        "action": F.lit(action),
        "n_rows": F.size("keys"),
    }
    return map_batches(rows, deliver, _RECEIPT_SCHEMA).withColumns(metadata_columns)


def read_delivery_history(database: Database, collection: Collection) -> DataFrame:
    """Return one row per exported key, with the versions it was ``sent_in`` and ``deleted_in``."""
    key_field = collection.fields[collection.primary_key]
    is_deletion = F.col("action").isin("delete", "deleted")

    def collect_versions(condition: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(condition, F.col("version"))))

    return (
        database.read(EXPORT_RECEIPTS.name)
        .where(F.col("collection") == collection.name)
        .select("action", "version", F.explode("keys").alias("key"))
        .groupBy(F.col("key").cast(key_field.stored_type).alias(key_field.name))
        .agg(
            collect_versions(~is_deletion).alias("sent_in"),
            collect_versions(is_deletion).alias("deleted_in"),
        )
    )


def _rebatch(batches: Batches, batch_size: int) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        n_ready = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size) for start in range(0, n_ready, batch_size)
        )
        buffered = table.slice(n_ready).to_batches() if n_ready < len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _deliver_partition(
    connect: Callable[[], VectorClient],
    store: VectorStore,
    collection: Collection,
    method: str,
    rows: Batches,
) -> Batches:
    with closing(connect()) as client:
        send_batch = getattr(client, method)
        for batch in _rebatch(rows, store.batch_size):
            keys = batch[collection.primary_key].to_pylist()
            batch_id = fingerprint(keys)
            if method == "insert":
                batch = batch.drop_columns(collection.primary_key)
            for attempt in range(1, store.attempts + 1):
                try:
                    send_batch(collection, batch_id, batch)
                    break
                except Exception:
                    if attempt == store.attempts:
                        raise
                    time.sleep(store.backoff_seconds * 2 ** (attempt - 1))
            receipt = batch_id, list(map(str, keys)), time.time_ns() // 1000
            yield pa.record_batch(
                [[value] for value in receipt], schema=_RECEIPT_SCHEMA
            )
