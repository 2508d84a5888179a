"""Tests for exports that run concurrently with other work on the same database."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark import TaskContext

from framevec.encoders import GridEncoder
from framevec.features import PATCHES, POOLED
from framevec.plans.ingest import Ingestion
from framevec.sinks import export
from framevec.sinks.clients import AT_LEAST_ONCE, VectorStore, register_client
from framevec.sinks.delivery import EXPORT_RECEIPTS, read_delivery_history
from framevec.sinks.export import export_collection, exporting
from framevec.sinks.folder_store import FolderClient, read_folder_store
from framevec.sources.tables import stream_table
from framevec.streaming.writers import ingest_videos
from tests.support.builders import make_file_rows, make_grid_encoder, table, make_video
from tests.support.compare import assert_rows_equal, collect_rows
from tests.test_export import (
    COLLECTION,
    add_rows,
    assert_delivered,
    count_files,
    make_flaky_store,
)

FILES = {f"{i}.mp4": make_video([0, 1], 2, seed=i) for i in range(12)}
TOTAL_BYTES = sum(map(len, FILES.values()))


def read_store_rows(spark, folder: Path, collection=COLLECTION):
    return read_folder_store(spark, str(folder), collection).drop(
        "batch_id", "batch_rows"
    )


@pytest.mark.parametrize("is_stream", [False, True])
def test_export_overlaps_with_encoding_of_next_wave(
    spark, database, tmp_path, is_stream
):
    base_encoder = make_grid_encoder(1)

    def wait_for_marker(name: str) -> None:
        deadline = time.time() + 30
        while not (tmp_path / name).exists():
            assert time.time() < deadline, f"nobody was {name}"
            time.sleep(0.02)

    class BlockingClient(FolderClient):
        def upsert(self, collection, batch_id, rows):
            (tmp_path / "sending").touch()
            wait_for_marker("encoding")
            super().upsert(collection, batch_id, rows)

    class BlockingEncoder(GridEncoder):
        dim = 1

        def patches(self, images):
            if (tmp_path / "second-wave").exists():
                (tmp_path / "encoding").touch()
                wait_for_marker("sending")
            return base_encoder.patches(images)

    class WaveTrackingIngestion(Ingestion):
        def write(self, transaction, *args, **kwargs):
            if transaction.paths(COLLECTION.name):
                (tmp_path / "second-wave").touch()
            return super().write(transaction, *args, **kwargs)

    register_client("waiting", BlockingClient)
    store = VectorStore("waiting", {"path": str(tmp_path)}, writers=1, attempts=1)
    options = {"wave_bytes": TOTAL_BYTES // 2, "export": store}
    ingestion = WaveTrackingIngestion(
        database, BlockingEncoder(), [POOLED.name], **options
    )
    videos_df = table(spark, "video_files", make_file_rows(FILES))
    if is_stream:
        videos_df.coalesce(2).write.parquet(str(tmp_path / "video_files.parquet"))
        ingest_videos(stream_table(spark, tmp_path, "video_files", 1), ingestion)
    else:
        ingestion.run(videos_df)
    assert database.read(COLLECTION.name).count() == 2 * len(FILES)
    assert_delivered(database, tmp_path)


def test_multi_wave_replace_exports_and_deletes_each_row_once(
    spark, database, tmp_path
):
    store = VectorStore("folder", {"path": str(tmp_path)}, writers=2)
    videos_df = table(spark, "video_files", make_file_rows(FILES))
    features = [POOLED.name, PATCHES.name]
    for n_waves in (1, 3):
        options = {"wave_bytes": TOTAL_BYTES // n_waves, "export": store}
        ingestion = Ingestion(database, make_grid_encoder(1), features, **options)
        ingestion.run(videos_df, "replace")
    for collection in ingestion.collections:
        stored_rows = collect_rows(database.read(collection.name))
        assert_rows_equal(read_store_rows(spark, tmp_path, collection), stored_rows)
        history_df = read_delivery_history(database, collection)
        counts_df = history_df.selectExpr("size(sent_in)", "size(deleted_in)")
        assert_rows_equal(counts_df, [(1, 0), (1, 1)] * len(stored_rows))


def test_exported_rows_are_not_resent_after_with_block_raises(
    spark, database, tmp_path
):
    store = VectorStore(
        "folder", {"path": str(tmp_path)}, writers=2, delivery=AT_LEAST_ONCE
    )
    add_rows(database, 10)
    with pytest.raises(InterruptedError), exporting(database, [COLLECTION], store):
        add_rows(database, 5)
        raise InterruptedError
    assert read_store_rows(spark, tmp_path).count() == 10
    export_collection(database, COLLECTION, store)
    assert read_store_rows(spark, tmp_path).count() == 15


def test_failed_export_stops_sending_but_preserves_concurrent_writes(
    database, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "FILES_PER_WRITER", 1)
    store = make_flaky_store(tmp_path, 1, writers=1, attempts=1)
    add_rows(database, 30, files=3)
    with pytest.raises(Exception, match="was lost"), exporting(
        database, [COLLECTION], store
    ):
        add_rows(database, 5)
    assert read_store_rows(database.spark, tmp_path).count() == 10
    assert database.read(COLLECTION.name).count() == 35
    assert count_files(tmp_path, "opened-*") == count_files(tmp_path, "closed-*")
    export_collection(database, COLLECTION, make_flaky_store(tmp_path, 0, writers=1))
    assert_delivered(database, tmp_path)
    assert_rows_equal(
        database.read(EXPORT_RECEIPTS.name).select("n_rows"), zip([10, 10, 10, 5])
    )


def test_only_writer_tasks_use_export_scheduler_pool(spark, database, tmp_path):
    class PoolRecordingClient(FolderClient):
        def upsert(self, collection, batch_id, rows):
            pool = TaskContext.get().getLocalProperty("spark.scheduler.pool")
            (tmp_path / f"pool-{pool}").touch()

    register_client("noting", PoolRecordingClient)
    add_rows(database, 4)
    with exporting(
        database, [COLLECTION], VectorStore("noting", {"path": str(tmp_path)})
    ):
        pass
    assert [path.name for path in tmp_path.glob("pool-*")] == [
        f"pool-{export.SCHEDULER_POOL}"
    ]
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None
