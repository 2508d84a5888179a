"""Writes scan only the partitions of the affected videos, regardless of table size."""

from __future__ import annotations

import re

import pytest

from framevec.features import POOLED
from framevec.plans.ingest import Ingestion
from framevec.plans.pending import PendingVideos
from framevec.sinks.database import Database
from framevec.sources.folder import scan_videos
from tests.support.builders import (
    make_file_rows,
    make_grid_encoder,
    timestamp_at,
    table,
    make_video,
    write_files,
)
from tests.support.compare import assert_rows_equal
from tests.support.plans import track_lookup_files, get_query_plan, rows_scanned

COLLECTION = POOLED.collection(8)
FILES = {f"{number}.mp4": make_video([0], 1, seed=number) for number in range(160)}


def store_old_rows(database: Database, n_videos: int) -> None:
    df = database.spark.range(n_videos, numPartitions=1).selectExpr(
        "id || '.mp4' AS video_path",
        "7 AS frame_id",
        "array_repeat(0F, 8) AS frame_embeddings",
    )
    with database.transaction() as transaction:
        transaction.append(COLLECTION, df)


def test_lookup_prunes_unrelated_buckets(spark, tmp_path):
    database = Database(spark, str(tmp_path / "key=value [1]"), n_buckets=16)
    store_old_rows(database, 320)
    store_old_rows(database, 320)
    with database.transaction() as transaction:
        transaction.delete(COLLECTION.name, spark.sql("SELECT '5.mp4' AS video_path"))
    snapshot = Database(spark, database.path, n_buckets=3).snapshot()
    keys = snapshot.lookup(spark.sql("SELECT '9.mp4' AS video_path"))
    pruned_df = snapshot.read_near(COLLECTION.name, keys)
    assert re.search(r"PartitionFilters: \[.*video_bucket", get_query_plan(pruned_df))
    assert (
        rows_scanned(pruned_df) < 640 / 8
        and pruned_df.where("video_path = '9.mp4'").count() == 2
    )
    assert snapshot.read(COLLECTION.name).count() == 638


@pytest.mark.parametrize(("n_old", "n_waves"), [(0, 3), (len(FILES), 20)])
def test_files_scanned_per_wave_stay_constant(
    spark, tmp_path, monkeypatch, n_old, n_waves
):
    database = Database(spark, str(tmp_path / "db"), n_buckets=10)
    store_old_rows(database, n_old)
    wave_bytes = len(FILES) * len(FILES["0.mp4"]) // n_waves + 1
    ingestion = Ingestion(
        database, make_grid_encoder(), [POOLED.name], wave_bytes=wave_bytes
    )
    monkeypatch.setattr("framevec.plans.ingest.task_slots", lambda _: 1)
    monkeypatch.setattr("framevec.operators.skew.shuffle_width", lambda _: 1)
    lookup_files = track_lookup_files(monkeypatch)

    ingestion.run(scan_videos(spark, write_files(tmp_path / "videos", FILES)), "resume")

    # An initial lookup finds the existing files; each wave then opens only its bucket's file.
    assert [len(files) for files in lookup_files.values()] == (
        [10] + [1] * (n_waves - 1) if n_old else []
    )
    stored_df = database.read(COLLECTION.name).select(POOLED.place)
    assert_rows_equal(stored_df, [(path, 0) for path in FILES])


def test_new_videos_scan_no_files_until_another_writer_appends(
    spark, tmp_path, monkeypatch
):
    database = Database(spark, str(tmp_path / "db"), n_buckets=8)
    ingestion = Ingestion(database, make_grid_encoder(), [POOLED.name])
    lookup_files = track_lookup_files(monkeypatch)

    def ingest_and_get_scanned_buckets(numbers: range, **overrides) -> set[str]:
        files = {f"{number}.mp4": FILES[f"{number}.mp4"] for number in numbers}
        lookup_files.clear()
        ingestion.run(
            table(spark, "video_files", make_file_rows(files, **overrides)), "refresh"
        )
        return {
            file.split("/")[-2] for files in lookup_files.values() for file in files
        }

    assert not ingest_and_get_scanned_buckets(
        range(1, 20)
    ) and not ingest_and_get_scanned_buckets(range(1, 40))
    # Only the first video in this range is already stored.
    assert (
        len(
            ingest_and_get_scanned_buckets(
                range(39, 60), modified_at=timestamp_at(10**10)
            )
        )
        == 1
    )
    store_old_rows(database, 1)
    assert ingest_and_get_scanned_buckets(
        range(60, 62)
    ) and ingest_and_get_scanned_buckets(range(1))
    stored_df = database.read(COLLECTION.name).select(POOLED.place)
    assert_rows_equal(stored_df, [(f"{number}.mp4", 0) for number in range(62)])


def test_table_with_fewer_files_than_waves_is_not_rescanned_per_wave(spark, tmp_path):
    table(spark, "video_files", make_file_rows(FILES)).coalesce(1).write.parquet(
        str(tmp_path / "table")
    )
    videos = spark.read.parquet(str(tmp_path / "table"))
    waves = list(
        PendingVideos(videos, table(spark, "run_events", []), "append").waves(5)
    )
    assert len(waves) == 5 and sum(map(rows_scanned, waves)) == len(FILES)
