"""Keep an external store in sync with a collection through incremental exports and repairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.files import path_of_uri
from framevec.schema import Collection
from framevec.session import cut_lineage
from framevec.sinks.clients import VectorStore
from framevec.sinks.database import Database, Snapshot, Transaction
from framevec.sinks.delivery import EXPORT_RECEIPTS, receipts_for
from framevec.sinks.reconcile import find_discrepancies, mend

FILES_PER_WRITER = 16
# With Spark's fair scheduler, a separate pool keeps writers from queuing behind encoder tasks.
SCHEDULER_POOL = "export"


def export_collection(
    database: Database, collection: Collection, store: VectorStore
) -> None:
    """Export the changes since the last export to ``store``, and record a receipt for each batch.

    For a mirror, new rows are upserted by primary key and removed rows are deleted, so batch and
    task retries are idempotent. Only added or removed files are read, and rows that merely moved
    to another file are not resent if their keys are auto-generated. Files are exported in small
    chunks, each committed with its receipts. Losing an executor therefore only repeats part of one
    chunk, and an interrupted export can resume. A batch that cannot be delivered fails the job.

    Progress is tracked by the collection ID that the store assigned. A collection that was dropped
    and recreated is therefore backfilled, while a new address or password has no effect. A
    non-empty mirror that this database has never exported to is repaired, which deletes any rows
    that exist only in the mirror.
    """
    for step in _IncrementalExport(database, collection, store).prepare():
        step.book()


@contextmanager
def exporting(
    database: Database, collections: Sequence[Collection], store: VectorStore
) -> Iterator[None]:
    """Export committed data in the background while the block runs and may commit to ``database``.

    The result is the same as calling :func:`export_collection` before the block. A background
    thread runs the export jobs sequentially, so concurrency never exceeds ``store.writers``. That
    thread does not commit: receipts are committed after the block, even if the block fails. Exiting
    waits for the export and re-raises its error, so a slow store applies backpressure.
    """
    spark = database.spark
    steps = [
        step
        for collection in collections
        for step in _IncrementalExport(database, collection, store).prepare()
    ]

    def deliver_steps() -> Iterator[_ExportStep]:
        for step in steps:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", SCHEDULER_POOL)
            yield step.delivered()

    with ExitStack() as stack:
        thread_pool = ThreadPoolExecutor(1, SCHEDULER_POOL)
        stack.callback(thread_pool.shutdown, cancel_futures=True)
        # A generator stops at its first exception, so nothing is sent after a failed step.
        deliver_next = inheritable_thread_target(spark)(deliver_steps().__next__)
        futures = [thread_pool.submit(deliver_next) for _ in steps]
        try:
            yield
        finally:
            for future in futures:
                future.result().book()


def diff_store(
    database: Database, collection: Collection, store: VectorStore
) -> DataFrame:
    """Return each ``key`` that needs repair, with its ``fault``: missing, altered or surplus.

    Neither the store nor the database is modified, so this needs no write access and can run
    concurrently with ingestion. Changes that have not been exported yet appear as discrepancies.
    """
    _require_mirror(store)
    store.identity(collection)
    return find_discrepancies(database.snapshot(), collection, store).select(
        "key", "fault"
    )


def repair_store(
    database: Database, collection: Collection, store: VectorStore
) -> DataFrame:
    """Reconcile every row of a mirror with the collection, and return the repair's receipts.

    Rows missing from the store are ``restored``, altered rows are ``corrected``, and rows not in
    the collection are ``deleted``. Nothing else is sent. An interrupted repair is resumed by the
    next repair or export, which only finds the remaining discrepancies.
    """
    _require_mirror(store)
    version = _IncrementalExport(database, collection, store).repair()
    is_from_repair = (F.col("collection") == collection.name) & (
        F.col("version") == version
    )
    return database.read(EXPORT_RECEIPTS.name).where(is_from_repair)


def _require_mirror(store: VectorStore) -> None:
    if store.makes_keys:
        raise ConfigError(
            "a store that makes its own keys cannot be compared with a collection"
        )


class _ExportStep(NamedTuple):
    """One commit of an export: a chunk of files, or the final step, which sends any deletes."""

    commit: Callable[[DataFrame | None], None]
    receipts: DataFrame | None = None

    def delivered(self) -> _ExportStep:
        """Materialize the receipts, so the data is sent now instead of at commit time."""
        return (
            self
            if self.receipts is None
            else self._replace(receipts=cut_lineage(self.receipts))
        )

    def book(self) -> None:
        """Commit the step with its receipts, sending the data if it has not been sent yet."""
        self.commit(self.receipts)


class _IncrementalExport:
    """Syncs a store from its last exported snapshot (``_has``) to a target one (``_wants``)."""

    def __init__(self, database: Database, collection: Collection, store: VectorStore):
        self._database = database
        self._collection = collection
        self._store = store
        (self._holding,) = store.ensure(collection)
        self._memo = f"export-{self._holding.identity}"
        self._has, self._wants = f"{self._memo}-has", f"{self._memo}-wants"

    def prepare(self) -> Iterator[_ExportStep]:
        """Finish any incomplete export or repair, then yield the steps for subsequent changes."""
        if self._is_in_doubt():
            self.repair()
            return
        for step in self._steps_left():
            step.book()
        if self._begin():
            yield from self._steps_left()

    def _is_in_doubt(self) -> bool:
        """Check if a mirror's state is unknown or inconsistent with the recorded progress."""
        snapshot = self._database.snapshot()
        progress = snapshot.memos.get(self._memo)
        if self._store.makes_keys:
            return False
        if progress is None:
            return not self._holding.is_unused
        had_rows = snapshot.has_table(self._has) and bool(snapshot.paths(self._has))
        return "is_repairing" in progress or (had_rows and self._holding.is_unused)

    def repair(self) -> int:
        """Reconcile the store with the current snapshot, and return that snapshot's version."""
        snapshot = self._database.snapshot()
        with self._database.transaction() as transaction:
            self._aim(transaction, is_repairing=True)
        mend(self._database, snapshot, self._collection, self._store)
        with self._database.transaction() as transaction:
            transaction.pin(self._wants, self._has)
            del transaction.memos[self._memo]["is_repairing"]
        return snapshot.version

    def _begin(self) -> bool:
        """Start an export of the current snapshot. Return False if the store is up to date."""
        name = self._collection.name
        snapshot = self._database.snapshot()
        if snapshot.has_table(self._has) and snapshot.paths(
            self._has
        ) == snapshot.paths(name):
            return False
        last_export = snapshot.memos.get(self._memo, {})
        has_monotonic_keys = snapshot.made_all_keys(
            self._collection, since=last_export.get("version", 0)
        )
        first_new_key = last_export.get("next_key") if has_monotonic_keys else None
        with self._database.transaction() as transaction:
            self._aim(transaction, first_new_key=first_new_key, files_sent=0)
        return True

    def _steps_left(self) -> Iterator[_ExportStep]:
        """Yield the remaining steps of the most recently started export."""
        snapshot = self._database.snapshot()
        key = self._collection.primary_key
        progress = snapshot.memos.get(self._memo, {})
        if "files_sent" not in progress:
            return
        added_files, removed_files = self._changed_files(snapshot)
        read_files = partial(snapshot.read, self._wants)
        chunk_size = FILES_PER_WRITER * self._store.writers
        build_receipts = partial(
            receipts_for, self._store, self._collection, progress["version"]
        )
        action = "insert" if self._store.makes_keys else "upsert"
        for chunk in batched(added_files[progress["files_sent"] :], chunk_size):
            df = read_files(chunk)
            if progress["first_new_key"]:
                df = df.where(df[key] >= progress["first_new_key"])
            yield _ExportStep(
                partial(self._commit_files, len(chunk)), build_receipts(action, df)
            )
        if removed_files and not self._store.makes_keys:
            deleted_keys_df = (
                read_files(removed_files)
                .select(key)
                .subtract(read_files(added_files).select(key))
            )
            yield _ExportStep(
                self._commit_end, build_receipts("delete", deleted_keys_df)
            )
        else:
            yield _ExportStep(self._commit_end)

    def _commit_files(self, n_files: int, receipts: DataFrame) -> None:
        with self._database.transaction() as transaction:
            transaction.append(EXPORT_RECEIPTS, receipts)
            transaction.memos[self._memo]["files_sent"] += n_files

    def _commit_end(self, receipts: DataFrame | None) -> None:
        with self._database.transaction() as transaction:
            if receipts is not None:
                transaction.append(EXPORT_RECEIPTS, receipts)
            transaction.pin(self._wants, self._has)
            del transaction.memos[self._memo]["files_sent"]

    def _aim(self, transaction: Transaction, **progress) -> None:
        transaction.create(EXPORT_RECEIPTS)
        transaction.pin(self._collection.name, self._wants)
        progress["next_key"] = transaction.next_key(self._collection)
        transaction.memos[self._memo] = {"version": transaction.version, **progress}

    def _changed_files(self, snapshot: Snapshot) -> tuple[list[str], list[str]]:
        """Return the added and removed files, without listing paths that both snapshots share."""
        old_paths = set(
            snapshot.paths(self._has) if snapshot.has_table(self._has) else ()
        )
        new_paths = set(snapshot.paths(self._wants))
        old_files, new_files = (
            set(
                map(path_of_uri, snapshot.read(self._wants, sorted(paths)).inputFiles())
            )
            for paths in (old_paths - new_paths, new_paths - old_paths)
        )
        return sorted(new_files - old_files), sorted(old_files - new_files)
