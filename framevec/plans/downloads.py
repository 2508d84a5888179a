"""Preview an external vector store and download its collections into a local database.

All access to the store is read-only. An unreadable store or collection fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.features import get_feature
from framevec.operators.skew import LookupTable
from framevec.plans.maintenance import PREVIEW_ROWS
from framevec.schema import DENSE_VECTOR_TYPES, Collection, quoted
from framevec.sinks.clients import VectorStore
from framevec.sinks.database import Database
from framevec.sinks.store_scan import scan_store


def preview_feature(
    store: VectorStore, collections: Sequence[Collection], feature_name: str
) -> list[dict]:
    """Return up to ten arbitrary rows of a feature's collection, which must be in ``collections``."""
    return store.preview(
        get_feature(feature_name).find_collection(collections), PREVIEW_ROWS
    )


def download_feature(
    database: Database,
    store: VectorStore,
    collections: Sequence[Collection],
    feature_name: str,
) -> DataFrame:
    """Download a feature's collection, preserving primary keys, and return the local copy.

    Later calls are incremental and add only new keys. A local collection containing rows from
    another source is rejected, because matching keys would no longer imply identical rows.
    """
    collection = get_feature(feature_name).find_collection(collections)
    memo_key = f"download-{store.identity(collection)}"
    primary_key = collection.primary_key
    with database.transaction() as transaction:
        transaction.create(collection)
        has_rows = bool(transaction.paths(collection.name))
        if has_rows and transaction.memos.get(memo_key) != transaction.next_key(
            collection
        ):
            raise ConfigError(
                f"{collection.name!r} holds rows that are not from this store"
            )
        rows = read_store(database.spark, store, collection)
        if has_rows:
            missing_keys = rows.select(primary_key).subtract(
                transaction.read(collection.name).select(primary_key)
            )
            rows = LookupTable(missing_keys).join(rows, "left_semi")
        transaction.adopt(collection, rows)
        transaction.memos[memo_key] = transaction.next_key(collection)
    return database.read(collection.name)


def read_store(
    spark: SparkSession, store: VectorStore, collection: Collection
) -> DataFrame:
    """Read a collection from the store, with one row per key and the declared column types."""
    rows = scan_store(
        spark, store, collection, partial(_enforce_declared_dims, collection)
    )
    return rows.withColumns(
        {name: F.parse_json(quoted(name)) for name in collection.json_fields}
    )


def _enforce_declared_dims(collection: Collection, rows: DataFrame) -> DataFrame:
    """Fail on the first dense vector whose dimension differs from the declared one."""
    for field in (
        f for f in collection.fields.values() if f.dtype in DENSE_VECTOR_TYPES
    ):
        dim_matches = F.coalesce(
            F.array_size(quoted(field.name)) == field.dim, F.lit(True)
        )
        rows = rows.where(
            F.assert_true(
                dim_matches, f"the store's vectors do not fit {field}"
            ).isNull()
        )
    return rows
