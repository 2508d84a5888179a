"""Streaming jobs that populate feature collections from video files or encoder messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framevec.encoders import EncoderCatalog
from framevec.errors import ConfigError
from framevec.features import Feature
from framevec.functions.paths import is_video
from framevec.operators.messages import validate_messages, deduplicate_messages
from framevec.plans.config import JobConfig
from framevec.plans.ingest import Ingestion
from framevec.plans.ledger import new_run_id
from framevec.plans.manifests import rescan
from framevec.plans.phases import create_targets, plan_job
from framevec.plans.writers import (
    MESSAGE_RECEIPTS,
    QUARANTINED_MESSAGES,
    append_validated_messages,
    upsert_messages,
)
from framevec.schema import Collection
from framevec.session import new_scratch_path
from framevec.sinks.database import Database, Transaction
from framevec.sources.folder import scan_videos
from framevec.streaming.runner import (
    is_compaction_due,
    compact_all_tables,
    run_stream,
    create_trigger_stream,
)


def ingest_videos(
    files: DataFrame, ingestion: Ingestion, every: str | None = None
) -> StreamingQuery:
    """Ingest videos as they arrive, committing features and failure records per micro-batch.

    Each batch is synced to the external store, if any, while the next is encoded. With ``every`` it
    is synced immediately, since the next batch may not arrive soon. Any backlog from a previous run
    is synced first, which also verifies connectivity before any video is encoded.

    A video that fails to encode goes to the ingestion's retry queue and is retried on the first
    trigger after its backoff, even if no files arrive. Without ``every``, the call blocks until the
    queue is empty. An encoder that fails on all input stops the stream before the batch commits,
    so a restart reprocesses the same videos with no retry attempts used up.
    """
    ingestion.create_tables()
    ingestion.pass_on()
    run_id = new_run_id(ingestion.database.snapshot())

    def apply_batch(transaction: Transaction, videos: DataFrame) -> None:
        ingestion.write(transaction, videos, run_id, retrying=True)

    def after_batch() -> None:
        if every:
            ingestion.pass_on()
        ingestion.retry_due()

    videos = files.where(is_video("video_path"))
    name = f"ingest-phase-{ingestion.phase}"
    options = {"every": every, "after_batch": after_batch, "keep_ticking": True}
    run_query = partial(
        run_stream, videos, ingestion.database, name, apply_batch, **options
    )
    if every:
        return run_query()
    query = run_query(beside_batch=ingestion.passing_on)
    ingestion.pass_on()
    ingestion.finish_retries()
    return query


def ingest_changes(
    root: str,
    ingestion: Ingestion,
    skip_unreadable: bool = False,
    catch_up: bool = False,
    listed: DataFrame | None = None,
) -> None:
    """Ingest videos added or modified in a folder since the last call, and run any due retries.

    The run log is read only if something changed. It prevents re-encoding an already ingested video
    that is only new to the manifest. With ``catch_up``, unchanged videos are also checked against
    the log, which is needed to backfill a new feature. ``listed`` is an optional up-to-date listing
    of the folder.

    Rows of removed videos are retained unless the ingestion's ``removals`` policy enables purging.
    If the removals exceed that policy's limit, the call fails before making any changes.
    """
    if ingestion.removals.purge and skip_unreadable:
        raise ConfigError(
            "with skip_unreadable, the videos of locked folders would be purged"
        )
    database = ingestion.database
    manifest = ingestion.manifest
    options = {"skip_unreadable": skip_unreadable, "listed": listed}
    with rescan(database, root, manifest, **options) as changes:
        if changes.n_removed and ingestion.removals.purge:
            ingestion.removals.check(
                changes.n_removed, database.read(manifest.name).count()
            )
            ingestion.create_tables()
            ingestion.purge(changes.rows.where("change = 'removed'"))
        if changes.count:
            # A changed file may have an older mtime. Null it to re-ingest regardless of the log.
            modified_at = F.expr(
                "if(change = 'added', modified_at, NULL) AS modified_at"
            )
            added_or_modified = changes.rows.where("change <> 'removed'")
            videos = added_or_modified.select(
                "video_path", "location", "size_bytes", modified_at
            )
            ingestion.run(videos, "follow")
        if catch_up:
            ingestion.run(changes.listing, "follow")
        elif not changes.count:
            ingestion.create_tables()
            ingestion.pass_on()
            ingestion.retry_due(replace=True)


def watch_folder(
    root: str,
    ingestion: Ingestion,
    every: str = "1 minute",
    skip_unreadable: bool = False,
) -> StreamingQuery:
    """Poll a folder and ingest new or modified videos until the query is stopped.

    Spark's file source skips names that start with a dot or an underscore, so each trigger calls
    :func:`ingest_changes` instead. This also re-ingests files that were read while partially
    written. Encoder failures are handled as in :func:`ingest_videos`. All progress is stored in the
    database, so a restart needs no other state.
    """
    return _start_folder_watch(
        ingestion.database.spark, root, [ingestion], every, skip_unreadable
    )


def watch_job(
    spark: SparkSession,
    config: JobConfig,
    warehouse: str,
    *,
    encoders: EncoderCatalog | None = None,
    every: str = "1 minute",
) -> StreamingQuery:
    """Validate all phases of a job config, then run them as in :func:`watch_folder`.

    Each trigger lists the folder once. The phases run sequentially, so they can share a database.
    Each phase has its own manifest and retry queue.
    """
    ingestions, _ = plan_job(spark, config, warehouse, encoders, "follow")
    create_targets(config, ingestions)
    return _start_folder_watch(
        spark, config.input_path, ingestions, every, config.skip_unreadable
    )


def _start_folder_watch(
    spark: SparkSession,
    root: str,
    phases: Sequence[Ingestion],
    every: str,
    skip_unreadable: bool,
) -> StreamingQuery:
    def poll_folder(_batch: DataFrame, batch_id: int) -> None:
        listing = scan_videos(spark, root, skip_unreadable=skip_unreadable)
        for ingestion in phases:
            ingest_changes(root, ingestion, catch_up=batch_id == 0, listed=listing)
            if is_compaction_due(batch_id):
                with ingestion.database.transaction() as transaction:
                    compact_all_tables(transaction)

    writer = create_trigger_stream(spark).writeStream.option(
        "checkpointLocation", new_scratch_path(spark, "ticks")
    )
    return writer.trigger(processingTime=every).foreachBatch(poll_folder).start()


def append_messages(
    messages: DataFrame,
    database: Database,
    collections: Sequence[Collection],
    every: str | None = None,
) -> StreamingQuery:
    """Append each message once, however late its duplicates arrive. Only IDs are kept in state."""
    database.create(*collections, MESSAGE_RECEIPTS, QUARANTINED_MESSAGES)

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        append_validated_messages(
            transaction, validate_messages(batch, collections), collections
        )

    name = "append-" + "-".join(sorted(collection.name for collection in collections))
    return run_stream(
        deduplicate_messages(messages), database, name, apply_batch, every=every
    )


def upsert_from_messages(
    messages: DataFrame,
    database: Database,
    feature: Feature,
    collection: Collection,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each message's rows by frame or video, unless a newer message was already applied."""
    database.create(collection, MESSAGE_RECEIPTS, QUARANTINED_MESSAGES)

    def apply_batch(transaction: Transaction, batch: DataFrame) -> None:
        upsert_messages(transaction, batch, feature, collection)

    return run_stream(
        messages, database, f"replace-{collection.name}", apply_batch, every=every
    )
