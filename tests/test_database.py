from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from framevec.errors import ConcurrentWriteError, ConfigError, SchemaMismatchError
from framevec.features import PATCHES, POOLED
from framevec.operators.skew import LookupTable
from framevec.schema import Table
from framevec.session import settings
from framevec.sinks.database import ROUTE_COLUMN, Database, MicroBatchId
from tests.support.compare import assert_rows_equal, collect_rows

ITEMS = Table("items", "id BIGINT, name STRING, size INT", auto_key="id")
REMARKS = Table("remarks", "name STRING, remark STRING")


def items(spark, *names: str):
    return spark.createDataFrame(
        [(name, len(name)) for name in names], "name STRING, size INT"
    )


def append(database: Database, *names: str) -> None:
    with database.transaction() as transaction:
        transaction.append(ITEMS, items(database.spark, *names))


def names(df) -> list[str]:
    return sorted(row.name for row in df.collect())


def test_repeated_create_preserves_rows_and_field_metadata(spark, database):
    collection = POOLED.collection(2)
    database.create(collection)
    assert database.read(collection.name).isEmpty()
    df = spark.createDataFrame(
        [("a.mp4", 0, [1.0, 2.0])], [*POOLED.place, "frame_embeddings"]
    )
    with database.transaction() as transaction:
        transaction.append(collection, df)
    database.create(collection)
    assert database.read(collection.name).count() == 1
    assert (
        database.read(collection.name).schema["video_path"].metadata["max_length"]
        == 512
    )
    assert database.snapshot().collection(collection.name).fields == collection.fields


def test_create_rejects_schema_mismatch(database):
    database.create(POOLED.collection(2))
    with pytest.raises(SchemaMismatchError):
        database.create(POOLED.collection(3))


def test_reading_missing_table_fails_without_creating_files(database, tmp_path):
    with pytest.raises(ConfigError):
        database.read("items")
    assert not list(tmp_path.iterdir())


def test_auto_keys_are_unique_and_increase_across_commits(database):
    for letter in "abcde":
        append(database, *(f"{letter}{i}" for i in range(20)))
    rows = sorted(collect_rows(database.read("items")))
    assert len({row[0] for row in rows}) == 100
    assert "".join(row[1][0] for row in rows) == "".join(
        letter * 20 for letter in "abcde"
    )
    assert database.snapshot().version == 5


def test_interrupted_transaction_rolls_back(spark, database):
    append(database, "old")
    with pytest.raises(KeyboardInterrupt), database.transaction() as transaction:
        transaction.delete("items", items(spark, "old").select("name"))
        transaction.append(ITEMS, items(spark, "new"))
        assert names(transaction.read("items")) == ["new"]
        raise KeyboardInterrupt
    assert names(database.read("items")) == ["old"]


def test_second_concurrent_commit_is_rejected(spark, database):
    with pytest.raises(
        ConcurrentWriteError
    ), database.transaction() as slow_transaction:
        slow_transaction.append(ITEMS, items(spark, "slow"))
        append(database, "fast")
    assert names(database.read("items")) == ["fast"]


def test_delete_rewrites_only_affected_files(spark, database):
    append(database, *"abcdefghijklmnop")
    append(database, "z")
    before_df = database.read("items")
    for name_to_delete in ("a", "b", "p"):
        files = set(database.read("items").inputFiles())
        with database.transaction() as transaction:
            transaction.delete(
                "items", items(spark, name_to_delete, "absent").select("name")
            )
        assert len(files - set(database.read("items").inputFiles())) == 1
    assert_rows_equal(
        database.read("items"),
        [row for row in collect_rows(before_df) if row[1] not in "abp"],
    )
    assert before_df.count() == 17


def test_unused_files_lists_unreferenced_files(spark, database):
    append(database, "a", "b")
    assert not database.unused_files()
    with database.transaction() as transaction:
        transaction.delete("items", items(spark, "a").select("name"))
    (unused_file,) = database.unused_files()
    assert pq.ParquetFile(unused_file.removeprefix("file:")).read()[
        "name"
    ].to_pylist() == ["a"]


def test_small_files_are_merged(spark, database):
    for letter in "abc":
        append(database, *(letter * count for count in range(1, 9)))
    before_df = database.read("items")
    with settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ), database.transaction() as txn:
        txn.merge_small_files("items")
    assert_rows_equal(database.read("items"), collect_rows(before_df))
    assert len(database.read("items").inputFiles()) == 1


def test_upsert_replaces_rows_by_key(spark, database):
    append(database, "a", "a", "b")
    with database.transaction() as transaction:
        transaction.upsert(
            ITEMS, items(spark, "a", "c").withColumn("size", F.lit(9)), ["name"]
        )
    assert_rows_equal(database.read("items").drop("id"), [("a", 9), ("b", 1), ("c", 9)])


def test_read_matching_prunes_files_without_matches(spark, database):
    append(database, "a")
    append(database, "b")
    df = database.snapshot().read_matching(
        "items", LookupTable(items(spark, "b").select("name"))
    )
    assert names(df) == ["b"] and len(df.inputFiles()) == 1


def test_append_routed_writes_multiple_tables(spark, database):
    staging = Table("passing", "remark STRING")
    rows = [(table.name, table.name, 1, "text") for table in (ITEMS, REMARKS, staging)]
    df = spark.createDataFrame(rows, [ROUTE_COLUMN, "name", "size", "remark"])
    with database.transaction() as transaction:
        written_df = transaction.append_routed([ITEMS, REMARKS], df, [staging])
    assert written_df.count() == 3 and database.snapshot().table_names == [
        "items",
        "remarks",
    ]
    assert_rows_equal(database.read("items").drop("id"), [("items", 1)])
    assert_rows_equal(database.read("remarks"), [("remarks", "text")])


def test_upsert_into_attached_table_leaves_source_unchanged(
    spark, database, sample_dir
):
    source = sample_dir / "stored_frames.parquet"
    original_df = spark.read.parquet(str(source))
    collection = POOLED.collection(32)
    original_bytes = source.read_bytes()
    with database.transaction() as transaction:
        transaction.attach(collection, str(source))
        transaction.upsert(collection, original_df.drop("id"), ["video_path"])
    attached_df = database.read(collection.name)
    assert (
        attached_df.count() == original_df.count()
        and source.read_bytes() == original_bytes
    )
    assert (
        attached_df.agg(F.min("id")).first()[0]
        > original_df.agg(F.max("id")).first()[0]
    )


def test_attach_rejects_schema_mismatch(database, sample_dir):
    with pytest.raises(SchemaMismatchError), database.transaction() as transaction:
        transaction.attach(
            PATCHES.collection(32), str(sample_dir / "stored_frames.parquet")
        )


def test_copied_database_reads_its_own_files(spark, database, tmp_path):
    append(database, "a")
    shutil.copytree(database.path.removeprefix("file:"), tmp_path / "elsewhere")
    df = Database(spark, str(tmp_path / "elsewhere")).read("items")
    assert names(df) == ["a"] and all("/elsewhere/" in file for file in df.inputFiles())


def test_put_overwrites_table_with_arrow_data(database):
    for remark in ("first", "second"):
        with database.transaction() as transaction:
            transaction.put(REMARKS, pa.table({"name": ["a"], "remark": [remark]}))
    assert_rows_equal(database.read("remarks"), [("a", "second")])


def test_committed_batches_are_tracked_per_stream(database):
    with database.transaction(MicroBatchId("one", 3)):
        pass
    batches = [("one", 3), ("one", 0), ("one", 4), ("two", 0)]
    assert [database.snapshot().has_batch(MicroBatchId(*b)) for b in batches] == [
        1,
        1,
        0,
        0,
    ]
