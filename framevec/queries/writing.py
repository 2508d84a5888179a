"""Queries that create collections and populate them from encoder messages and JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.features import PATCHES, POOLED, TOKENS, Feature
from framevec.functions.vectors import BFLOAT16, FLOAT16, quantize_vector
from framevec.operators.messages import (
    validate_messages,
    deduplicate_messages,
    filter_by_feature,
    extract_token_vectors,
    explode_messages,
)
from framevec.operators.versions import get_current_rows
from framevec.plans.declarations import create_declared_collections
from framevec.plans.imports import import_records, quarantine_invalid_records
from framevec.plans.writers import MESSAGE_ID, upsert_messages, write_messages
from framevec.queries.archive import QUEUE_DIMS, Archive, get_declared_collection
from framevec.schema import Collection
from framevec.session import new_scratch_path
from framevec.sinks.clients import VectorStore
from framevec.sinks.export import export_collection
from framevec.sinks.folder_store import read_folder_store

NOTE_COLLECTION = "frame_note_collection"


def build_queue_collection(feature: Feature) -> Collection:
    """Build the target collection for a feature's messages, with a source message ID field."""
    return feature.collection(QUEUE_DIMS[feature], MESSAGE_ID)


def _write_feature(spark: SparkSession, data_dir: str, feature: Feature) -> DataFrame:
    archive = Archive(spark, data_dir)
    database = archive.new_database("messages")
    messages = filter_by_feature(archive.table("feature_messages"), feature)
    write_messages(database, messages, [build_queue_collection(feature)])
    return database.read(feature.collection_name)


def create_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every valid collection declared in a job config, and return a per-field report."""
    configs = Archive(spark, data_dir).table("job_configs")
    return create_declared_collections(configs, new_scratch_path(spark, "warehouse"))


def route_feature_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to its feature's collection or to quarantine, and return the receipts."""
    archive = Archive(spark, data_dir)
    collections = [build_queue_collection(PATCHES), build_queue_collection(POOLED)]
    database = archive.new_database("messages")
    receipts = write_messages(database, archive.table("feature_messages"), collections)
    return receipts.select("message_id", "video_path", "collection", "status", "n_rows")


def write_patch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one keyed row per grid cell of each valid patch message."""
    return _write_feature(spark, data_dir, PATCHES)


def write_pooled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one keyed row per frame of each valid pooled message."""
    return _write_feature(spark, data_dir, POOLED)


def explode_token_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid token messages into one row per frame and token."""
    collection = build_queue_collection(TOKENS)
    messages = filter_by_feature(
        Archive(spark, data_dir).table("feature_messages"), TOKENS
    )
    rows = explode_messages(
        validate_messages(deduplicate_messages(messages), [collection])
    )
    return rows.select(
        [
            F.col(field.name).cast(field.stored_type)
            for field in collection.supplied_fields
        ]
    )


def cast_half_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every token vector to both bfloat16 and float16 precision."""
    return extract_token_vectors(
        Archive(spark, data_dir).table("feature_messages")
    ).select(
        *("message_id", "frame_id", "patch_id"),
        quantize_vector("vector", BFLOAT16).alias("as_bfloat16"),
        quantize_vector("vector", FLOAT16).alias("as_float16"),
    )


def upsert_patch_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each frame from its latest patch message instead of appending duplicates.

    ``action`` indicates whether a row was kept, updated or inserted.
    """
    archive = Archive(spark, data_dir)
    database = archive.writable_copy(PATCHES)
    collection = get_declared_collection(database, PATCHES)
    with database.transaction() as transaction:
        first_new_id = transaction.next_key(collection)
        upsert_messages(
            transaction, archive.table("feature_messages"), PATCHES, collection
        )
    before = archive.stored(PATCHES).groupBy(PATCHES.place).count()
    after = get_current_rows(database.read(collection.name), PATCHES.place)
    change_type = F.when(F.col("count").isNull(), "inserted").otherwise("updated")
    action = (
        F.when(F.col("id") < first_new_id, "kept")
        .otherwise(change_type)
        .alias("action")
    )
    return after.join(before.hint("merge"), PATCHES.place, "left").select(
        *after.columns, action
    )


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every input record against the collection schemas in the ``imports`` job config."""
    archive = Archive(spark, data_dir)
    database = archive.new_database("imports")
    collections = archive.config("imports").collections
    return quarantine_invalid_records(
        database, archive.table("insert_records"), collections
    )


def import_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the frame notes, which use all 17 dtypes, keeping the latest record per key.

    The JSON field is returned as a string, and the sparse vector as two parallel arrays.
    """
    archive = Archive(spark, data_dir)
    database = archive.new_database("imports")
    note_collections = [
        c for c in archive.config("imports").collections if c.name == NOTE_COLLECTION
    ]
    records = archive.table("insert_records").where(
        F.col("collection_name") == NOTE_COLLECTION
    )
    import_records(database, records, note_collections)
    display_columns = {
        "extra": F.to_json("extra"),
        "sparse_indices": F.map_keys("sparse_vector"),
        "sparse_values": F.map_values("sparse_vector"),
    }
    return (
        database.read(NOTE_COLLECTION)
        .withColumns(display_columns)
        .drop("sparse_vector")
    )


def export_vector_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the patch collection to a folder store, and return the store's contents."""
    database = Archive(spark, data_dir).writable_copy(PATCHES)
    collection = get_declared_collection(database, PATCHES)
    store_path = new_scratch_path(spark, "vector-store")
    export_collection(database, collection, VectorStore("folder", {"path": store_path}))
    return read_folder_store(spark, store_path, collection)
