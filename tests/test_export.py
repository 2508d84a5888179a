from __future__ import annotations

import sys
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock, call

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framevec.errors import ConfigError, SchemaMismatchError
from framevec.features import POOLED
from framevec.plans import maintenance
from framevec.plans.downloads import read_store
from framevec.plans.imports import import_records
from framevec.plans.ingest import Ingestion
from framevec.queries.archive import Archive
from framevec.queries.writing import NOTE_COLLECTION
from framevec.schema import Collection, Field
from framevec.session import shuffle_width
from framevec.sinks import export, folder_store, milvus
from framevec.sinks.clients import AT_LEAST_ONCE, VectorStore, register_client
from framevec.sinks.delivery import EXPORT_RECEIPTS, read_delivery_history
from framevec.sinks.export import export_collection, repair_store
from framevec.sinks.folder_store import KEYS_PER_BLOCK, FolderClient, read_folder_store
from framevec.sinks.milvus import MilvusClient
from tests.support.builders import make_file_rows, make_grid_encoder, table, make_video
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import (
    get_query_plan,
    rows_scanned,
    count_shuffled_rows,
    track_lookup_scan_counts,
)

COLLECTION = POOLED.collection(1)


def add_rows(database, count: int, files: int = 1) -> None:
    df = database.spark.range(count, numPartitions=files).selectExpr(
        "'a.mp4' AS video_path",
        "id AS frame_id",
        "array(float(id)) AS frame_embeddings",
    )
    with database.transaction() as transaction:
        transaction.append(COLLECTION, df)


def assert_delivered(database, store_path: Path) -> None:
    store_df = read_folder_store(database.spark, str(store_path), COLLECTION)
    assert_rows_equal(
        store_df.drop("batch_id", "batch_rows"),
        collect_rows(database.read(COLLECTION.name)),
    )


def make_flaky_store(folder: Path, failures: int, **settings) -> VectorStore:
    """Build a store whose clients raise after writing each of their first ``failures`` batches."""

    class FlakyWriteClient(FolderClient):
        def __init__(self, options):
            super().__init__(options)
            self.name = uuid.uuid4().hex
            self.failures = failures
            (folder / f"opened-{self.name}").touch()

        def upsert(self, collection, batch_id, rows):
            super().upsert(collection, batch_id, rows)
            self.failures -= 1
            if self.failures >= 0:
                raise ConnectionError("the answer was lost")

        def close(self):
            (folder / f"closed-{self.name}").touch()

    register_client("unreliable", FlakyWriteClient)
    return VectorStore(
        "unreliable", {"path": str(folder)}, backoff_seconds=0, **settings
    )


def count_files(folder: Path, pattern: str) -> int:
    return len(list(folder.glob(pattern)))


def test_retried_batches_do_not_duplicate_rows_or_receipts(database, tmp_path):
    add_rows(database, 100, files=4)
    export_collection(
        database, COLLECTION, make_flaky_store(tmp_path, 2, batch_size=30, writers=2)
    )
    assert_delivered(database, tmp_path)
    assert_rows_equal(
        database.read(EXPORT_RECEIPTS.name).select("n_rows"), zip([30, 30, 20, 20])
    )
    assert (
        count_files(tmp_path, "opened-*") == count_files(tmp_path, "closed-*") == 1 + 2
    )


def test_export_fails_when_retries_are_exhausted(database, tmp_path):
    add_rows(database, 10)
    with pytest.raises(Exception, match="the answer was lost"):
        export_collection(
            database, COLLECTION, make_flaky_store(tmp_path, 3, writers=1)
        )
    assert count_files(tmp_path, "opened-*") == count_files(tmp_path, "closed-*")
    export_collection(database, COLLECTION, make_flaky_store(tmp_path, 0, batch_size=3))
    assert_delivered(database, tmp_path)


def test_incremental_export_sends_only_new_rows(database, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "FILES_PER_WRITER", 2)
    target = VectorStore("folder", {"path": str(tmp_path)}, writers=1)
    for n_rows, n_files in ((30, 3), (5, 1), (0, 1)):
        add_rows(database, n_rows, n_files)
        export_collection(database, COLLECTION, target)
    assert_delivered(database, tmp_path)
    assert_rows_equal(
        database.read(EXPORT_RECEIPTS.name).select("n_rows"), zip([20, 10, 5])
    )


def test_export_syncs_row_changes_from_refresh_purge_and_compaction(
    spark, database, tmp_path
):
    target = VectorStore("folder", {"path": str(tmp_path)})
    ingestion = Ingestion(database, make_grid_encoder(1), [POOLED.name], export=target)
    files = {f"{i}.mp4": make_video([0, 1], 2, seed=i) for i in range(40)}
    videos_df = table(spark, "video_files", make_file_rows(files))

    def export_and_assert_totals(upserts: int, deletes: int) -> None:
        export_collection(database, COLLECTION, target)
        assert_delivered(database, tmp_path)
        totals = dict(
            database.read(EXPORT_RECEIPTS.name)
            .groupBy("action")
            .sum("n_rows")
            .collect()
        )
        assert (totals["upsert"], totals.get("delete", 0)) == (upserts, deletes)

    ingestion.run(videos_df, "refresh")
    assert_delivered(database, tmp_path)
    changed = make_file_rows(
        {"0.mp4": make_video([0], 1, seed=99)}, modified_at=datetime.now(UTC)
    )
    ingestion.run(table(spark, "video_files", changed), "refresh")
    export_and_assert_totals(80 + 1, 2)
    maintenance.purge_removed(
        database, [COLLECTION.name], videos_df.where("video_path <> '1.mp4'")
    )
    export_and_assert_totals(81, 2 + 2)
    ingestion.run(videos_df.where("video_path = '2.mp4'"), "append")
    maintenance.compact(database, POOLED)
    export_and_assert_totals(81 + 2, 4 + 2)

    preview = [tuple(row.values()) for row in target.preview(COLLECTION, 100)]
    assert_rows_equal(database.read(COLLECTION.name), preview)
    assert len(target.preview(COLLECTION, 10)) == 10


def test_interrupted_export_completes_before_later_changes_are_sent(database, tmp_path):
    add_rows(database, 10, files=2)
    with pytest.raises(Exception, match="the answer was lost"):
        export_collection(
            database, COLLECTION, make_flaky_store(tmp_path, 3, writers=1)
        )
    with database.transaction() as transaction:
        transaction.delete(COLLECTION.name, database.spark.sql("SELECT 3S AS frame_id"))
    assert not database.unused_files()
    export_collection(database, COLLECTION, make_flaky_store(tmp_path, 0))
    assert_delivered(database, tmp_path)
    assert len(database.unused_files()) == 1
    # Versions 2, 4 and 5 start, send and complete the interrupted export; version 3 is the delete.
    history_df = read_delivery_history(database, COLLECTION).drop("id")
    assert sorted(collect_rows(history_df)) == [([1], [])] * 9 + [([1], [5])]


def test_auto_key_store_receives_each_row_once_and_no_deletes(database, tmp_path):
    store = VectorStore(
        "folder", {"path": str(tmp_path)}, 4, writers=1, delivery=AT_LEAST_ONCE
    )
    add_rows(database, 10)
    export_collection(database, COLLECTION, store)
    with database.transaction() as transaction:
        transaction.delete(COLLECTION.name, database.spark.sql("SELECT 3S AS frame_id"))
    export_collection(database, COLLECTION, store)
    assert sorted(row["frame_id"] for row in store.preview(COLLECTION, 99)) == list(
        range(10)
    )
    receipts_df = database.read(EXPORT_RECEIPTS.name).select("action", "n_rows")
    assert_rows_equal(receipts_df, [("insert", 4), ("insert", 4), ("insert", 2)])


def test_concurrent_inserts_get_unique_keys_above_minimum_and_explicit_keys_fail(
    spark, tmp_path
):
    clients = [FolderClient({"path": str(tmp_path)}) for _ in range(16)]
    rows = pa.table(
        {"video_path": ["a", "b"], "frame_id": [0, 0], "frame_embeddings": [[1], [2]]}
    )
    clients[0].ensure_collection(COLLECTION)
    clients[0].make_keys_above(COLLECTION, 10**13)
    with ThreadPoolExecutor(len(clients)) as pool:
        for _ in range(2):
            list(
                pool.map(
                    lambda client: client.insert(COLLECTION, "batch", rows), clients
                )
            )
    keys = [row["id"] for row in clients[0].preview(COLLECTION, 99)]
    assert len(keys) == 64 and min(keys) > 10**13
    for write in (clients[0].insert, clients[0].upsert):
        with pytest.raises(SchemaMismatchError, match="bring a key"):
            write(COLLECTION, "batch", rows.append_column("id", [[1, 2]]))


def test_all_dtypes_round_trip_through_store(spark, awkward, database, tmp_path):
    tables = Archive(spark, awkward.folder)
    import_records(
        database, tables.table("insert_records"), tables.config("imports").collections
    )
    notes = database.snapshot().collection(NOTE_COLLECTION)
    export_collection(database, notes, VectorStore("folder", {"path": str(tmp_path)}))
    store_df = read_folder_store(spark, str(tmp_path), notes).drop(
        "batch_id", "batch_rows"
    )
    assert_rows_equal(
        store_df,
        collect_rows(database.read(notes.name).withColumn("extra", F.to_json("extra"))),
    )
    downloaded_df = read_store(
        spark, VectorStore("folder", {"path": str(tmp_path)}), notes
    )
    assert downloaded_df.dtypes == database.read(notes.name).dtypes
    assert_rows_equal(
        downloaded_df.withColumn("extra", F.to_json("extra")), collect_rows(store_df)
    )
    assert repair_store(
        database, notes, VectorStore("folder", {"path": str(tmp_path)})
    ).isEmpty()


def test_invalid_sink_config_and_schema_mismatch_are_rejected(tmp_path):
    with pytest.raises(ConfigError, match="unknown sink type"):
        VectorStore("tape")
    with pytest.raises(ConfigError, match="delivery"):
        VectorStore("folder", delivery="at_most_once")
    client = FolderClient({"path": str(tmp_path)})
    client.ensure_collection(COLLECTION)
    with pytest.raises(SchemaMismatchError):
        client.ensure_collection(POOLED.collection(2))


class TestMilvusClient:
    @pytest.fixture
    def library(self, monkeypatch):
        library = MagicMock()
        library.DataType.__getitem__.side_effect = str.lower
        monkeypatch.setitem(sys.modules, "pymilvus", library)
        return library

    @staticmethod
    def described(dim: int = 1, **overrides) -> dict:
        fields = [
            {"name": "id", "type": "int64"},
            {"name": "video_path", "type": "varchar", "params": {"max_length": 512}},
            {"name": "frame_id", "type": "int16", "params": {}},
            {
                "name": "frame_embeddings",
                "type": "float_vector",
                "params": {"dim": dim},
            },
        ]
        return {"collection_id": 7, "fields": fields, **overrides}

    def test_identifies_collection_by_id_and_validates_schema(self, library):
        store = VectorStore("milvus")
        describe = library.MilvusClient.return_value.describe_collection
        describe.return_value = self.described()
        (original,) = store.ensure(COLLECTION)
        assert original.identity == VectorStore("milvus", {"port": 1}).identity(
            COLLECTION
        )
        describe.return_value = self.described(collection_id=8)
        assert original.identity != store.identity(COLLECTION)
        describe.return_value = self.described(dim=2)
        with pytest.raises(SchemaMismatchError, match="other fields"):
            store.ensure(COLLECTION)

    @pytest.mark.parametrize(("counts", "is_unused"), [([0, 0], True), ([0, 5], False)])
    def test_is_unused_accounts_for_unflushed_rows(self, library, counts, is_unused):
        server = library.MilvusClient.return_value
        server.get_collection_stats.side_effect = [
            {"row_count": count} for count in counts
        ]
        assert MilvusClient({}).is_unused(COLLECTION) == is_unused

    def test_creates_missing_collection_without_auto_id(self, library):
        server = library.MilvusClient.return_value
        server.has_collection.return_value = False
        MilvusClient({"host": "vectors.example.org"}).ensure_collection(COLLECTION)
        library.MilvusClient.assert_called_once_with(
            uri="http://vectors.example.org:19530"
        )
        assert server.create_schema.return_value.add_field.call_args_list == [
            call("id", "int64", is_primary=True),
            call("video_path", "varchar", max_length=512),
            call("frame_id", "int16"),
            call("frame_embeddings", "float_vector", dim=1),
        ]

    def test_auto_id_collection_requires_at_least_once_delivery(self, library):
        server = library.MilvusClient.return_value
        server.describe_collection.return_value = self.described(auto_id=True)
        with pytest.raises(SchemaMismatchError):
            VectorStore("milvus").ensure(COLLECTION)
        VectorStore("milvus", delivery=AT_LEAST_ONCE).ensure(COLLECTION)
        MilvusClient({}).insert(COLLECTION, "batch", pa.table({"frame_id": [2]}))
        server.insert.assert_called_once_with(COLLECTION.name, [{"frame_id": 2}])

    def test_splits_skewed_keys_into_bounded_partitions(self, library, monkeypatch):
        keys = [-(2**63), *range(25), *range(10**12, 10**12 + 9), 2**63 - 1]
        relation = duckdb.from_arrow(pa.table({"id": keys}))

        def filter_keys(expr: str) -> list[int]:
            return [key for (key,) in relation.filter(expr).fetchall()]

        server = library.MilvusClient.return_value
        server.query.side_effect = lambda _, expr, **__: [
            {"count(*)": len(filter_keys(expr))}
        ]
        monkeypatch.setattr(milvus, "ROWS_PER_PART", 10)
        partitions = list(map(filter_keys, MilvusClient({}).parts(COLLECTION)))
        assert sum(partitions, []) == keys and all(
            0 < len(part) <= 10 for part in partitions
        )

    def test_deletes_by_key_and_previews_without_filter(self, library):
        server = library.MilvusClient.return_value
        server.query.return_value = [{"id": 2}]
        MilvusClient({}).delete(COLLECTION, "batch", pa.table({"id": [1]}))
        server.delete.assert_called_once_with(COLLECTION.name, ids=[1])
        assert MilvusClient({}).preview(COLLECTION, 10) == [{"id": 2}]

    @pytest.mark.parametrize(
        ("dtype", "stored", "sent"),
        [
            ("JSON", '{"a":1}', {"a": 1}),
            ("FLOAT16_VECTOR", [1.0], b"\x00\x3c"),
            ("BFLOAT16_VECTOR", [1.0], b"\x80\x3f"),
        ],
    )
    def test_serializes_and_deserializes_values_by_dtype(
        self, library, dtype, stored, sent
    ):
        collection = Collection("things", [Field("it", dtype, dim=1)])
        MilvusClient({}).upsert(collection, "batch", pa.table({"it": [stored]}))
        library.MilvusClient.return_value.upsert.assert_called_once_with(
            "things", [{"it": sent}]
        )
        pages = library.MilvusClient.return_value.query_iterator.return_value
        pages.next.side_effect = [
            [{"it": [sent] if isinstance(sent, bytes) else sent}]
        ] * 2 + [[]]
        batches = MilvusClient({}).read(
            collection, "", pa.table({"it": [stored]}).schema, 1
        )
        assert [batch.to_pylist() for batch in batches] == [[{"it": stored}]] * 2
        pages.close.assert_called_once()


def test_folder_store_read_shuffles_only_duplicate_keys(spark, tmp_path):
    client = FolderClient({"path": str(tmp_path)})
    client.ensure_collection(COLLECTION)

    def upsert_batch(batch_id: str, keys: list[int], value: float) -> None:
        columns = {
            "id": keys,
            "video_path": ["a.mp4"] * len(keys),
            "frame_id": pa.array(keys, pa.int16()),
            "frame_embeddings": pa.array([[value]] * len(keys), pa.list_(pa.float32())),
        }
        client.upsert(COLLECTION, batch_id, pa.table(columns))

    upsert_batch("old", list(range(1000)), 1.0)
    upsert_batch("new", [2, 3, 3], 2.0)
    client.delete(COLLECTION, "gone", pa.table({"id": [0, 1, 5000]}))
    store_df = read_folder_store(spark, str(tmp_path), COLLECTION)
    assert count_shuffled_rows(store_df.drop("batch_rows")) <= 9 + 20
    updated = [(key, "a.mp4", key, [2.0], "new", 2) for key in (2, 3)]
    assert_rows_equal(
        store_df,
        updated + [(key, "a.mp4", key, [1.0], "old", 996) for key in range(4, 1000)],
    )


def make_frames_table(
    paths: list[str | None], keys: list[int | None] | None = None
) -> pa.Table:
    columns = {
        "video_path": pa.array(paths, pa.string()),
        "frame_id": pa.array([0] * len(paths), pa.int16()),
        "frame_embeddings": pa.array([[1.0]] * len(paths), pa.list_(pa.float32())),
    }
    return pa.table(columns | ({"id": pa.array(keys, pa.int64())} if keys else {}))


@pytest.mark.parametrize("n_old", [0, 3])
def test_folder_store_skips_duplicate_scan_for_auto_keys(
    spark, tmp_path, monkeypatch, n_old
):
    client = FolderClient({"path": str(tmp_path)})
    client.ensure_collection(COLLECTION)
    for key in range(n_old):
        client.upsert(COLLECTION, "old", make_frames_table(["old.mp4"], [key]))
    client.make_keys_above(COLLECTION, n_old)
    for _ in range(2):
        client.insert(COLLECTION, "retried", make_frames_table(["new.mp4"] * 50))
    scan_counts = track_lookup_scan_counts(monkeypatch)
    assert read_folder_store(spark, str(tmp_path), COLLECTION).count() == n_old + 100
    assert scan_counts == [n_old]


@pytest.mark.parametrize("has_marked_names", [True, False])
def test_folder_store_with_inserts_resolves_duplicate_null_and_deleted_keys(
    spark, tmp_path, has_marked_names
):
    client = FolderClient({"path": str(tmp_path)})
    client.ensure_collection(COLLECTION)
    client.upsert(
        COLLECTION, "first", make_frames_table(["a", "b", "c", "d"], [1, 2, 3, None])
    )
    client.upsert(
        COLLECTION, "second", make_frames_table([None, None, "f"], [2, 2, None])
    )
    client.make_keys_above(COLLECTION, 3)
    auto_keys = [KEYS_PER_BLOCK + i for i in range(3)]
    client.delete(COLLECTION, "too early", pa.table({"id": [auto_keys[0]]}))
    client.insert(COLLECTION, "third", make_frames_table(["g", "h", None]))
    client.delete(COLLECTION, "gone", pa.table({"id": [3, auto_keys[1], 99]}))
    for file in () if has_marked_names else list(tmp_path.glob("*/*-inserted.parquet")):
        file.rename(file.with_name(file.name.replace("-inserted", "")))
    store_df = read_folder_store(spark, str(tmp_path), COLLECTION).select(
        "id", "video_path"
    )
    assert_rows_equal(
        store_df,
        [(1, "a"), (2, None), (None, "f"), (auto_keys[0], "g"), (auto_keys[2], None)],
    )


def test_folder_store_is_scanned_and_shuffled_once_for_join(
    spark, tmp_path, monkeypatch
):
    client = FolderClient({"path": str(tmp_path)})
    client.ensure_collection(COLLECTION)
    read = partial(read_folder_store, spark, str(tmp_path), COLLECTION)
    assert read(to_join=["video_path"]).isEmpty()
    client.upsert(
        COLLECTION, "first", make_frames_table(["a", "b", "c", "d"], [1, 2, 3, None])
    )
    client.delete(COLLECTION, "gone", pa.table({"id": [1, 3, 99]}))
    client.upsert(COLLECTION, "second", make_frames_table([None, "e"], [1, None]))
    client.upsert(COLLECTION, "third", make_frames_table(["f", "g"], [2, 2]))
    expected = [(1, None, "second", 2), (2, "g", "third", 1), (None, "e", "second", 2)]
    assert_rows_equal(read().drop("frame_id", "frame_embeddings"), expected)

    scan_counts = track_lookup_scan_counts(monkeypatch)
    store_df = read(to_join=["video_path"])
    assert_rows_equal(store_df, expected)
    joined = spark.range(5).join(
        store_df.drop("batch_rows").hint("merge"), "id", "full"
    )
    assert (scan_counts, rows_scanned(joined), count_shuffled_rows(joined)) == (
        [],
        11,
        5 + 11,
    )
    assert "frame_embeddings" not in get_query_plan(joined)


def test_join_partition_count_scales_with_store_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder_store, "BATCHES_PER_TASK", 2)
    client = FolderClient({"path": str(tmp_path)})
    n_tasks = shuffle_width(spark) + 3
    client.ensure_collection(COLLECTION)
    for key in range(2 * n_tasks):
        client.upsert(COLLECTION, str(key), make_frames_table(["a.mp4"], [key]))
    store_df = read_folder_store(
        spark, str(tmp_path), COLLECTION, to_join=["video_path"]
    )
    assert store_df.drop("batch_rows").rdd.getNumPartitions() == n_tasks
