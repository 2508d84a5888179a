from __future__ import annotations

import os
import shutil

import pytest

from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED
from framevec.operators import skew
from framevec.plans.ingest import Ingestion
from framevec.plans.ledger import LEDGER, RUN_EVENTS
from framevec.plans.manifests import compare_listings, manifest_table, rescan
from framevec.sinks.database import Snapshot
from framevec.sources.folder import scan_videos
from framevec.streaming.writers import ingest_changes
from tests.support.builders import make_grid_encoder, make_video, write_files
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import count_shuffled_rows


def scan(database, root) -> list[tuple]:
    with rescan(database, str(root)) as changes:
        rows = collect_rows(
            changes.rows.select("video_path", "change", "old_bytes", "size_bytes")
        )
    assert changes.count == len(rows)
    return rows


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_rescan_detects_added_removed_and_changed_files(
    spark, database, tmp_path, monkeypatch, can_broadcast
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000 if can_broadcast else 0)
    paths = [
        "same/a.mp4",
        "gone/a.mp4",
        "x/_grown.MKV",
        "x/.older.avi",
        "x/a b%20[1].mov",
        "m.mp4",
    ]
    root = tmp_path / "videos"
    write_files(root, dict.fromkeys([*paths, "notes.txt"], b"ab"))
    assert_rows_equal(
        scan(database, root), [(path, "added", None, 2) for path in paths]
    )

    shutil.rmtree(root / "gone")
    original_mtime_ns = (root / paths[2]).stat().st_mtime_ns
    write_files(root, {paths[2]: b"abc", "new/deep/empty.mp4": b"", "notes.txt": b""})
    os.utime(root / paths[2], ns=(original_mtime_ns, original_mtime_ns))
    os.utime(root / paths[3], (0, 0))
    (root / "m.mp4").rename(root / "M.mp4")

    expected = [("gone/a.mp4", "removed", 2, None), ("m.mp4", "removed", 2, None)]
    expected += [("new/deep/empty.mp4", "added", None, 0), ("M.mp4", "added", None, 2)]
    expected += [(paths[2], "changed", 2, 3), (paths[3], "changed", 2, 2)]
    assert_rows_equal(scan(database, root), expected)
    manifest_df = database.read(manifest_table().name)
    assert_rows_equal(
        manifest_df,
        collect_rows(scan_videos(spark, str(root)).select(manifest_df.columns)),
    )
    version = database.snapshot().version
    assert not scan(database, root) and database.snapshot().version == version


def test_rescan_keeps_manifest_on_interrupt_and_rejects_different_root(
    database, tmp_path
):
    root = write_files(tmp_path / "videos", {"a.mp4": b""})
    scan(database, root)
    write_files(tmp_path / "videos", {"b.mp4": b""})
    with pytest.raises(KeyboardInterrupt), rescan(database, root):
        raise KeyboardInterrupt
    assert scan(database, root) == [("b.mp4", "added", None, 0)]
    with pytest.raises(ConfigError, match="another folder"):
        scan(database, tmp_path)


def test_files_in_unchanged_folders_are_not_shuffled(spark):
    previous_df = spark.range(50_000).selectExpr(
        "concat(id div 100, '/', id, '.mp4') AS video_path",
        "id AS size_bytes",
        "timestamp_seconds(id) AS modified_at",
    )
    changes_df = compare_listings(
        previous_df,
        previous_df.where("size_bytes <> 7").selectExpr("*", "'' AS location"),
    )
    assert count_shuffled_rows(changes_df) == 199
    assert_rows_equal(
        changes_df.select("video_path", "change"), [("0/7.mp4", "removed")]
    )


def test_incremental_ingestion_processes_only_changed_files(
    spark, database, tmp_path, monkeypatch
):
    root = write_files(
        tmp_path / "videos", {"a.mp4": make_video([0], 1), "b.mp4": make_video([0], 1)}
    )
    ingestion = Ingestion(database, make_grid_encoder(), [POOLED.name])
    ingestion.run(scan_videos(spark, root), "resume")
    ingest_changes(root, ingestion)
    assert database.read(LEDGER.name).count() == 2

    write_files(tmp_path / "videos", {"a.mp4": make_video([0, 1], 2)})
    os.utime(f"{root}/a.mp4", (0, 0))
    ingest_changes(root, ingestion)
    stored_df = database.read(POOLED.collection_name).select(POOLED.place)
    assert_rows_equal(stored_df, [("a.mp4", 0), ("a.mp4", 1), ("b.mp4", 0)])
    assert database.read(LEDGER.name).count() == 3

    tables_read, original_read = [], Snapshot.read
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda *args: tables_read.append(args[1]) or original_read(*args),
    )
    ingest_changes(root, ingestion)
    assert tables_read and RUN_EVENTS.name not in tables_read
    backfill_ingestion = Ingestion(
        database, make_grid_encoder(), [POOLED.name, PATCHES.name]
    )
    ingest_changes(root, backfill_ingestion, catch_up=True)
    assert database.read(PATCHES.collection_name).count() == 3 * 6
