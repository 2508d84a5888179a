"""Validate JSON records against declared collection schemas and load the valid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.functions.json_values import ALLOW_DUPLICATE_KEYS_CONF
from framevec.operators.records import OK, validate_records
from framevec.operators.skew import LookupTable, repartition_if_few_files
from framevec.schema import Collection, Table, quoted
from framevec.session import cut_lineage, settings
from framevec.sinks.database import ROUTE_COLUMN, Database, Snapshot, Transaction

SUPERSEDED = "superseded"

_STATUS_COLUMNS_DDL = "record_id BIGINT, collection_name STRING, status STRING"
RECORD_RECEIPTS = Table("record_receipts", f"{_STATUS_COLUMNS_DDL}, record_key STRING")
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    f"{_STATUS_COLUMNS_DDL}, field_name STRING, record_json STRING",
)


def _has_natural_key(collection: Collection) -> bool:
    return collection.primary_key not in (None, collection.auto_key)


def _add_record_status(
    snapshot: Snapshot,
    records: DataFrame,
    collections: Sequence[Collection],
    keep_values: bool,
) -> DataFrame:
    """Validate records and mark those superseded by a newer record with the same primary key.

    The newer record may be in this batch or already loaded.
    """
    natural_keys = [
        F.col("values")[collection.name][collection.primary_key].cast("string")
        for collection in filter(_has_natural_key, collections)
    ]
    with settings(records.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        validated = validate_records(
            repartition_if_few_files(records, "record_id"), collections
        )
        key = F.when(
            F.col("status") == OK, F.coalesce(*natural_keys, F.lit(None).cast("string"))
        )
        validated = validated.withColumn("record_key", key)
        validated = cut_lineage(validated if keep_values else validated.drop("values"))
    key_cols = ["collection_name", "record_key", "record_id"]
    incoming = validated.where("record_key IS NOT NULL").select(key_cols)
    existing = (
        snapshot.read(RECORD_RECEIPTS.name)
        .where("record_key IS NOT NULL")
        .select(key_cols)
    )
    latest = (
        incoming.union(existing)
        .groupBy(key_cols[:2])
        .agg(F.max("record_id").alias("record_id"))
    )
    superseded = incoming.join(latest, "record_id", "left_anti")
    superseded = LookupTable(
        superseded.select("record_id", F.lit(SUPERSEDED).alias("loss")), ["record_id"]
    )
    return superseded.join(validated, "left").withColumn(
        "status", F.coalesce("loss", "status")
    )


def _write_receipts(transaction: Transaction, validated: DataFrame) -> None:
    """Write a receipt for every record and quarantine rejected records not already quarantined."""
    quarantined = transaction.read(QUARANTINED_RECORDS.name).selectExpr(
        "record_id", "1 AS is_known"
    )
    is_new_reject = (F.col("status") != OK) & F.col("is_known").isNull()
    routes = F.array(
        F.lit(RECORD_RECEIPTS.name), F.when(is_new_reject, QUARANTINED_RECORDS.name)
    )
    rows = validated.join(quarantined, "record_id", "left")
    routed = rows.withColumn(ROUTE_COLUMN, F.explode(F.array_compact(routes)))
    transaction.append_routed([RECORD_RECEIPTS, QUARANTINED_RECORDS], routed)


def quarantine_invalid_records(
    database: Database, records: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Return each record's ``status`` and quarantine rejected records, without loading any."""
    with database.transaction() as transaction:
        transaction.create(RECORD_RECEIPTS)
        transaction.create(QUARANTINED_RECORDS)
        validated = _add_record_status(
            transaction, records, collections, keep_values=False
        )
        quarantined = transaction.read(QUARANTINED_RECORDS.name)
        rejected = validated.where(F.col("status") != OK).join(
            quarantined, "record_id", "left_anti"
        )
        transaction.append(QUARANTINED_RECORDS, rejected)
    return validated.select("record_id", "status", "field_name")


def import_records(
    database: Database, records: DataFrame, collections: Sequence[Collection]
) -> None:
    """Load valid records with their declared types and quarantine the rest.

    Records with a natural primary key are deduplicated within and across imports, keeping the
    highest ``record_id``. Records that already have a receipt are skipped, so the import is
    idempotent.
    """
    database.create(*collections, RECORD_RECEIPTS, QUARANTINED_RECORDS)
    with database.transaction() as transaction:
        new_records = records.join(
            transaction.read(RECORD_RECEIPTS.name), "record_id", "left_anti"
        )
        validated = _add_record_status(
            transaction, new_records, collections, keep_values=True
        )
        for collection in collections:
            should_load = (F.col("status") == OK) & (
                F.col("collection_name") == collection.name
            )
            rows = validated.where(should_load).select(
                f"values.{quoted(collection.name)}.*"
            )
            if _has_natural_key(collection):
                transaction.upsert(collection, rows, [collection.primary_key])
            else:
                transaction.append(collection, rows)
        _write_receipts(transaction, validated)
