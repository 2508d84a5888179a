"""Reconcile an external store with a collection and repair any discrepancies.

The read tasks reduce each row on both sides to a key and a hash, so vectors are never shuffled or
persisted. A hash tree over key ranges then isolates the mismatched rows, and only those are re-read
and sent. Reconciliation never relies on delivery receipts or progress records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.operators.digests import (
    ALTERED,
    MISSING,
    SURPLUS,
    filter_to_mismatched_ranges,
    union_expected_and_actual,
    find_mismatched_keys,
)
from framevec.operators.skew import LookupTable
from framevec.operators.waves import iter_waves
from framevec.schema import DENSE_VECTOR_TYPES, Collection, Field, quoted
from framevec.session import cut_and_measure
from framevec.sinks.clients import VectorStore
from framevec.sinks.database import Database, Snapshot
from framevec.sinks.delivery import send
from framevec.sinks.store_scan import scan_store

# Repair action recorded in the delivery receipts for each discrepancy type.
REPAIR_ACTIONS = {MISSING: "restored", ALTERED: "corrected", SURPLUS: "deleted"}
# Small enough to broadcast a wave's keys to the tasks that read the rows.
FAULTS_PER_WAVE = 500_000


def find_discrepancies(
    snapshot: Snapshot, collection: Collection, store: VectorStore
) -> DataFrame:
    """Return the ``key`` and ``fault`` of each row that differs between the store and the snapshot.

    ``file_hash`` identifies the file containing the expected row. Positive and negative zero
    compare equal, and JSON is compared by parsed value rather than as text.
    """
    key = F.col(quoted(collection.primary_key)).alias("key")
    value_columns = [
        name for name in collection.fields if name != collection.primary_key
    ]

    def hash_rows(df: DataFrame) -> DataFrame:
        parsed_json = {
            name: F.try_parse_json(quoted(name)) for name in collection.json_fields
        }
        return (
            df.withColumns(parsed_json)
            .withColumn("_digest", _digest(collection))
            .drop(*value_columns)
        )

    expected_df = snapshot.read(collection.name)
    file_hash = (
        _file_hash() if snapshot.paths(collection.name) else F.lit(None).cast("bigint")
    )
    actual_df = scan_store(snapshot.spark, store, collection, hash_rows)
    combined_df = union_expected_and_actual(
        expected_df.select(
            key, _digest(collection).alias("digest"), file_hash.alias("file_hash")
        ),
        actual_df.select(key, F.col("_digest").alias("digest")),
    )
    candidates_df = filter_to_mismatched_ranges(combined_df, "key")
    return find_mismatched_keys(
        candidates_df, "key", F.max("file_hash").alias("file_hash")
    )


def mend(
    database: Database, snapshot: Snapshot, collection: Collection, store: VectorStore
) -> None:
    """Repair a store to match a snapshot's collection. Each wave is committed with its receipts."""
    expected_df = snapshot.read(collection.name)
    count_exprs = {
        fault: F.count_if(F.col("fault") == fault) for fault in REPAIR_ACTIONS
    }
    discrepancies_df, counts = cut_and_measure(
        find_discrepancies(snapshot, collection, store), **count_exprs
    )
    for fault, action in REPAIR_ACTIONS.items():
        if not counts[fault]:
            continue
        n_waves = math.ceil(counts[fault] / FAULTS_PER_WAVE)
        wave_index = F.pmod(F.coalesce("file_hash", F.xxhash64("key")), F.lit(n_waves))
        for wave_df in iter_waves(
            discrepancies_df.where(F.col("fault") == fault), wave_index, n_waves
        ):
            keys_df = wave_df.select(
                F.col("key").alias(collection.primary_key), "file_hash"
            )
            payload_df = (
                keys_df.drop("file_hash")
                if fault == SURPLUS
                else _fetch_rows_by_key(expected_df, keys_df)
            )
            with database.transaction() as transaction:
                send(
                    transaction, store, collection, snapshot.version, action, payload_df
                )


def _fetch_rows_by_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching ``keys``. A file path filter lets Spark skip unrelated files."""
    lookup = LookupTable(keys, keys.columns[:1], files=F.collect_set("file_hash"))
    pruned_df = df.where(_file_hash().isin(list(lookup.measured["files"])))
    return lookup.join(pruned_df, "left_semi").select(*map(quoted, df.columns))


def _file_hash() -> Column:
    return F.xxhash64("_metadata.file_path")


def _digest(collection: Collection) -> Column:
    """Hash all values in a row. Null flags are included because Spark's hash skips nulls."""
    values = [_to_hashable_column(field) for field in collection.fields.values()]
    dense_columns = [
        f.name for f in collection.fields.values() if f.dtype in DENSE_VECTOR_TYPES
    ]
    return F.xxhash64(
        *map(F.isnull, values),
        *(F.array_size(quoted(name)) for name in dense_columns),
        *values,
    )


def _to_hashable_column(field: Field) -> Column:
    value = F.col(quoted(field.name))
    if field.dtype == "SPARSE_FLOAT_VECTOR":
        return F.sort_array(F.map_entries(value))
    return F.to_json(value) if field.dtype in ("JSON", "ARRAY") else value
