"""Streaming tests: rows arrive out of order in three files, with a crash and restart in between."""

from __future__ import annotations

import os
import shutil
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from framevec.features import POOLED
from framevec.plans.ingest import Ingestion
from framevec.plans.ledger import LEDGER, QUARANTINED_VIDEOS
from framevec.plans.writers import QUARANTINED_MESSAGES
from framevec.queries import streams
from framevec.queries.archive import Archive
from framevec.sinks.clients import AT_LEAST_ONCE, VectorStore, register_client
from framevec.sinks.database import Database, Transaction
from framevec.sinks.folder_store import FolderClient, read_folder_store
from framevec.sources.folder import scan_videos
from framevec.sources.tables import TABLE_COLUMNS, stream_table
from framevec.streaming import monitors, pooling, writers
from tests.support.builders import make_grid_encoder, make_video, write_files
from tests.support.compare import assert_rows_equal, check_and_drop_ids
from tests.support.plans import track_lookup_files


class IncrementalArchive:
    """A copy of an archive in which one table is written incrementally, one file at a time."""

    def __init__(self, archive, folder: Path, table_name: str):
        self.folder = str(folder)
        filename = f"{table_name}.parquet"
        shutil.copytree(archive.folder, folder, ignore=shutil.ignore_patterns(filename))
        self._rows = pq.read_table(f"{archive.folder}/{filename}")
        self._target = folder / filename
        self._target.mkdir()

    def deliver(self, part: int) -> None:
        rows = self._rows.take(list(range(part, len(self._rows), 3)))
        pq.write_table(rows, self._target / "_arriving")
        (self._target / "_arriving").rename(self._target / f"{part}.parquet")


@pytest.fixture
def run_roughly(spark, awkward, database, tmp_path, monkeypatch):
    def run_with_restart(job, table_name: str):
        source = IncrementalArchive(awkward, tmp_path / "feed", table_name)
        original_commit = Transaction.commit
        monkeypatch.setattr(
            Archive,
            "stream",
            lambda _, name: stream_table(spark, source.folder, name, 1),
        )
        monkeypatch.setattr(Archive, "new_database", lambda *_: database)
        monkeypatch.setattr("framevec.streaming.runner.BATCHES_PER_MERGE", 2)

        def commit_and_crash(transaction, batch=None):
            original_commit(transaction, batch)
            if batch and batch.number == 1:
                raise SystemError("stopped before Spark noted the batch as done")

        monkeypatch.setattr(Transaction, "commit", commit_and_crash)
        source.deliver(0)
        source.deliver(1)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            job(spark, source.folder)
        monkeypatch.setattr(Archive, "writable_copy", lambda *_: database)
        source.deliver(2)
        return job(spark, source.folder)

    return run_with_restart


def get_malformed_statuses(archive, feature: str) -> list[tuple]:
    statuses = [
        (message.message_id, archive.unpack(message)[0])
        for message in archive.messages(feature)
    ]
    return [row for row in statuses if row[1] != "written"]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_pool_patches, "stored_patches"),
        (streams.stream_embed_live_frames, "source_frames"),
        (streams.stream_ingest_progress, "run_events"),
        (streams.stream_stalled_attempts, "run_events"),
    ],
)
def test_output_is_unaffected_by_batching_replays_and_restarts(
    run_roughly, awkward, job, table
):
    assert_rows_equal(run_roughly(job, table), getattr(awkward, job.__name__)())


def test_each_video_is_ingested_or_quarantined_exactly_once(
    run_roughly, awkward, database
):
    stored_df = run_roughly(streams.stream_ingest_videos, "video_files")
    assert_rows_equal(check_and_drop_ids(stored_df), awkward.stream_ingest_videos())
    unplayable_df = database.read(QUARANTINED_VIDEOS.name).where(
        "stage NOT IN ('encode', 'write')"
    )
    assert unplayable_df.count() == len(awkward.videos()) - len(awkward.playable())


def test_stream_exports_each_batch_to_external_store(
    spark, awkward, database, tmp_path
):
    store = VectorStore("folder", {"path": str(tmp_path)})
    ingestion = Ingestion(database, make_grid_encoder(), [POOLED.name], export=store)
    writers.ingest_videos(stream_table(spark, awkward.folder, "video_files"), ingestion)
    exported_df = read_folder_store(spark, str(tmp_path), ingestion.collections[0])
    assert exported_df.count() == database.read(POOLED.collection_name).count() > 0


def test_stream_recovers_from_store_outage_without_data_loss(
    spark, awkward, database, tmp_path
):
    source = IncrementalArchive(awkward, tmp_path / "feed", "video_files")
    status_file = tmp_path / "state"

    class FlakyClient(FolderClient):
        def insert(self, collection, batch_id, rows):
            if status_file.read_text() == "down":
                raise ConnectionError("the store is down")
            super().insert(collection, batch_id, rows)

    register_client("moody", FlakyClient)
    store = VectorStore(
        "moody", {"path": str(tmp_path)}, attempts=1, delivery=AT_LEAST_ONCE
    )
    encoder = Archive(spark, awkward.folder).encoder()
    ingestion = Ingestion(database, encoder, [POOLED.name], export=store)
    for part in range(3):
        source.deliver(part)
    status_file.write_text("down")
    with pytest.raises(StreamingQueryException, match="the store is down"):
        writers.ingest_videos(
            stream_table(spark, source.folder, "video_files", 1), ingestion
        )
    assert 0 < database.read(LEDGER.name).count() < len(awkward.videos())
    status_file.write_text("up")
    writers.ingest_videos(
        stream_table(spark, source.folder, "video_files", 1), ingestion
    )
    exported_df = read_folder_store(spark, str(tmp_path), ingestion.collections[0])
    deduplicated_df = (
        check_and_drop_ids(exported_df).drop("batch_id", "batch_rows").distinct()
    )
    assert_rows_equal(deduplicated_df, awkward.stream_ingest_videos())


def test_watch_folder_ingests_each_video_once_regardless_of_filename(
    spark, database, tmp_path
):
    ingestion = Ingestion(database, make_grid_encoder(), [POOLED.name])
    paths = ["day=1/a b%20[1].mp4", "b.MKV", "_DSC1.mp4", ".h.mp4", "_d/x.mp4"]
    # Truncate one file in the first batch to simulate a write in progress.
    file_batches = {paths[0]: make_video([0], 1), paths[1]: b"RV"}, dict.fromkeys(
        paths[1:], make_video([0], 1)
    )
    for files in file_batches:
        root = write_files(tmp_path / "in put", files | {"notes.txt": b"text"})
        query = writers.watch_folder(root, ingestion, every="1 hour")
        try:
            while not query.recentProgress:
                query.awaitTermination(0.1)
        finally:
            query.stop()
    assert_rows_equal(
        database.read(POOLED.collection_name).select("video_path"), zip(paths)
    )
    assert database.read(LEDGER.name).count() == len(paths) + 1
    version = database.snapshot().version
    ingestion.run(scan_videos(spark, root), "follow")
    assert database.snapshot().version == version


def test_files_scanned_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    database = Database(spark, str(tmp_path / "db"), n_buckets=1024)
    (tmp_path / "stored_patches.parquet").mkdir()
    schema = to_arrow_schema(StructType.fromDDL(TABLE_COLUMNS["stored_patches"]))
    for i in range(20):
        row = i, f"{i % 18}.mp4", 0, 0, 0, [float(i)]
        path = tmp_path / "stored_patches.parquet" / f"{i}.parquet"
        pq.write_table(pa.table([[value] for value in row], schema=schema), path)
        os.utime(path, (time.time() - 100 + i,) * 2)
    scanned_files = track_lookup_files(monkeypatch)
    pooling.pool_arriving_patches(
        stream_table(spark, tmp_path, "stored_patches", 1), database, 1
    )
    assert len(scanned_files) >= 19 and max(map(len, scanned_files.values())) <= 6
    assert_rows_equal(
        database.read(pooling.FRAME_MEANS.name).select("last_id"), zip(range(2, 20))
    )
    assert_rows_equal(
        database.read(pooling.ARRIVED_PATCHES.name).select("id"), zip(range(2, 20))
    )


def test_each_patch_message_is_written_or_quarantined_exactly_once(
    run_roughly, awkward, database
):
    stored_df = run_roughly(streams.stream_write_patch_messages, "feature_messages")
    assert_rows_equal(
        check_and_drop_ids(stored_df), awkward.stream_write_patch_messages()
    )
    quarantined_df = database.read(QUARANTINED_MESSAGES.name).select(
        "message_id", "status"
    )
    assert_rows_equal(
        quarantined_df, get_malformed_statuses(awkward, "video_embedding")
    )


def test_late_message_does_not_overwrite_newer_or_restore_deleted_rows(
    run_roughly, awkward, database
):
    stored_df = run_roughly(streams.stream_replace_pooled_videos, "feature_messages")
    assert_rows_equal(stored_df, awkward.stream_replace_pooled_videos())
    quarantined_df = database.read(QUARANTINED_MESSAGES.name).select(
        "message_id", "status"
    )
    assert_rows_equal(quarantined_df, get_malformed_statuses(awkward, POOLED.name))


def test_running_stream_updates_table_incrementally(spark, awkward, database, tmp_path):
    source = IncrementalArchive(awkward, tmp_path / "feed", "run_events")
    started_counts = []
    events_df = stream_table(spark, source.folder, "run_events")
    query = monitors.track_ingest_progress(
        events_df, database, every="100 milliseconds"
    )
    try:
        for part in range(3):
            source.deliver(part)
            query.processAllAvailable()
            progress_df = database.read(monitors.INGEST_PROGRESS.name)
            started_counts.append(progress_df.groupBy().sum("n_started").first()[0])
    finally:
        query.stop()
    assert started_counts == sorted(set(started_counts))
    assert_rows_equal(progress_df, awkward.stream_ingest_progress())
