"""Writer jobs that store encoder messages in the collection for each message's feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.features import PATCHES, Feature
from framevec.operators.messages import (
    WRITTEN,
    validate_messages,
    deduplicate_messages,
    filter_by_feature,
    explode_messages,
)
from framevec.operators.skew import LookupTable
from framevec.operators.versions import latest_per_key
from framevec.schema import Collection, Field, Table
from framevec.session import cut_lineage
from framevec.sinks.database import ROUTE_COLUMN, Database, Snapshot, Transaction
from framevec.sources.tables import TABLE_COLUMNS

# Collections that declare this field record the source message of each row.
MESSAGE_ID = Field("message_id", "INT64")

MESSAGE_RECEIPTS = Table(
    "message_receipts",
    """message_id BIGINT, queued_at TIMESTAMP, video_path STRING, message_frame INT,
    collection STRING, status STRING, n_rows BIGINT""",
    by_video=True,
)
QUARANTINED_MESSAGES = Table(
    "quarantined_messages", f"{TABLE_COLUMNS['feature_messages']}, status STRING"
)

_MESSAGE_ORDER = ["queued_at", "message_id"]


def append_validated_messages(
    transaction: Transaction,
    validated_messages: DataFrame,
    collections: Sequence[Collection],
) -> DataFrame:
    """Write vector rows, receipts and quarantined messages in one pass, and return the receipts.

    Each message's vector array is padded with a null element that explodes into its receipt row. A
    rejected message has no vectors and gets a second null element, routed to the quarantine table.
    """
    null_vector = F.lit(None).cast("array<float>")
    padded = validated_messages.withColumns(
        {
            "collection": F.concat("feature_name", F.lit("_collection")),
            "n_rows": F.zeroifnull(F.array_size("vectors")),
            "vectors": F.coalesce(
                F.concat("vectors", F.array(null_vector)),
                F.array(null_vector, null_vector),
            ),
        }
    )
    target_table = (
        F.when(F.col("position") < F.col("n_rows"), F.col("collection"))
        .when(F.col("position") == F.col("n_rows"), MESSAGE_RECEIPTS.name)
        .otherwise(QUARANTINED_MESSAGES.name)
    )
    written = transaction.append_routed(
        [*collections, MESSAGE_RECEIPTS, QUARANTINED_MESSAGES],
        explode_messages(padded).withColumn(ROUTE_COLUMN, target_table),
    )
    receipts = written.where(F.col(ROUTE_COLUMN) == MESSAGE_RECEIPTS.name)
    return receipts.select(MESSAGE_RECEIPTS.schema.names)


def write_messages(
    database: Database, messages: DataFrame, collections: Sequence[Collection]
) -> DataFrame:
    """Append each message once and return the receipts. Invalid messages do not block others.

    Messages that already have a receipt are skipped, so reprocessing a queue is idempotent.
    """
    with database.transaction() as transaction:
        transaction.create(MESSAGE_RECEIPTS)
        existing_receipts = transaction.read(MESSAGE_RECEIPTS.name)
        new_messages = deduplicate_messages(messages).join(
            existing_receipts, "message_id", "left_anti"
        )
        return append_validated_messages(
            transaction, validate_messages(new_messages, collections), collections
        )


def _message_merge_key() -> Column:
    """Return the merge key of a validated message or its receipt.

    A rejected message's key includes its ID, so it only matches its own duplicates.
    """
    return F.expr(
        f"struct(video_path, message_frame, if(status = '{WRITTEN}', NULL, message_id) AS refused)"
    )


def get_latest_receipts(
    snapshot: Snapshot, collection: str, key_lookup: LookupTable | None = None
) -> DataFrame:
    """Return the receipt of the latest message for each frame or video in a collection."""
    table_name = MESSAGE_RECEIPTS.name
    receipts = (
        snapshot.read_near(table_name, key_lookup)
        if key_lookup
        else snapshot.read(table_name)
    )
    receipts = receipts.where(F.col("collection") == collection).withColumn(
        "subject", _message_merge_key()
    )
    if key_lookup:
        receipts = key_lookup.prefilter(
            receipts.withColumn("digest", F.xxhash64("subject"))
        )
    return latest_per_key(receipts, ["subject"], _MESSAGE_ORDER)


def upsert_messages(
    transaction: Transaction,
    messages: DataFrame,
    feature: Feature,
    collection: Collection,
) -> None:
    """Upsert valid messages, replacing all stored rows for each message's frame or video.

    The latest message wins regardless of arrival order. Receipts track the current message even if
    it produced no rows, so a stale or duplicate message never overwrites or restores data.
    """
    transaction.create(collection)
    transaction.create(MESSAGE_RECEIPTS)
    validated = validate_messages(filter_by_feature(messages, feature), [collection])
    updates = latest_per_key(
        validated.withColumn("subject", _message_merge_key()),
        ["subject"],
        _MESSAGE_ORDER,
    )
    if transaction.paths(MESSAGE_RECEIPTS.name):
        updates = cut_lineage(updates)
        key_hashes = updates.select(F.xxhash64("subject").alias("digest"), "video_path")
        key_lookup = transaction.lookup(key_hashes, ["digest"])
        latest_receipts = get_latest_receipts(transaction, collection.name, key_lookup)
        latest_receipts = latest_receipts.select(
            "subject", F.struct(*_MESSAGE_ORDER).alias("standing")
        )
        is_newer = F.col("standing").isNull() | (
            F.struct(*_MESSAGE_ORDER) > F.col("standing")
        )
        updates = updates.join(latest_receipts, "subject", "left").where(is_newer)
    existing_paths = transaction.paths(collection.name)
    applied = append_validated_messages(transaction, updates, [collection]).where(
        F.col("status") == WRITTEN
    )
    frame_key = [F.col("message_frame").alias("frame_id")] if feature == PATCHES else []
    transaction.delete(
        collection.name, applied.select("video_path", *frame_key), among=existing_paths
    )
