"""Tests for vector store reconciliation and repair. All store corruption is simulated."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from framevec import cli
from framevec.errors import ConfigError
from framevec.features import POOLED
from framevec.operators import digests, skew
from framevec.plans import maintenance
from framevec.sinks import reconcile
from framevec.sinks.clients import AT_LEAST_ONCE, VectorStore
from framevec.sinks.database import Database
from framevec.sinks.delivery import EXPORT_RECEIPTS
from framevec.sinks.export import diff_store, export_collection, repair_store
from framevec.sinks.folder_store import FolderClient, read_folder_store
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.plans import rows_scanned
from tests.test_export import (
    COLLECTION,
    add_rows,
    assert_delivered,
    count_files,
    make_flaky_store,
)
from tests.test_job_files import COLOUR_COLLECTION, CUSTOM_ENCODER_ARGS, write_job_file


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "store").mkdir()
    return tmp_path / "store"


def make_mirror_store(folder: Path, **options) -> VectorStore:
    return VectorStore("folder", {"path": str(folder), **options}, batch_size=4)


def corrupt_store(folder: Path, lost=(), written=()) -> None:
    client = FolderClient({"path": str(folder)})
    client.delete(COLLECTION, "damage", pa.table({"id": pa.array(lost, pa.int64())}))
    types = pa.int64(), pa.string(), pa.int16(), pa.list_(pa.float32())
    rows = [dict(zip(COLLECTION.fields, row)) for row in written]
    schema = pa.schema(zip(COLLECTION.fields, types))
    client.upsert(COLLECTION, "damage", pa.Table.from_pylist(rows, schema))


def collect_repair_actions(receipts) -> list[tuple]:
    return collect_rows(
        receipts.select(F.explode(F.col("keys").cast("array<bigint>")), "action")
    )


def count_sent_rows(database) -> int:
    return (
        database.read(EXPORT_RECEIPTS.name)
        .agg(F.zeroifnull(F.sum("n_rows")))
        .first()[0]
    )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_repairs_only_missing_altered_and_surplus_rows(
    database, folder, monkeypatch, as_if_large
):
    add_rows(database, 600, files=3)
    export_collection(
        database, COLLECTION, VectorStore("folder", {"path": str(folder)})
    )
    rows = sorted(collect_rows(database.read(COLLECTION.name)))
    missing_keys = [row[0] for row in (*rows[:6], rows[-1])]
    altered_rows = [
        (rows[300][0], "b.mp4", *rows[300][2:]),
        (*rows[301][:2], None, rows[301][3]),
        (*rows[302][:3], [0.25]),
        (*rows[303][:3], [*rows[303][3], None]),
        (*rows[304][:3], None),
    ]
    surplus_rows = [(key, "c.mp4", 0, [1.0]) for key in (-(2**63), 2**63 - 1)]
    corrupt_store(folder, missing_keys, [*altered_rows, *surplus_rows, rows[400]])
    if as_if_large:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(reconcile, "FAULTS_PER_WAVE", 4)

    receipts = repair_store(database, COLLECTION, make_mirror_store(folder))

    expected = [(key, "restored") for key in missing_keys]
    expected += [(row[0], "corrected") for row in altered_rows] + [
        (row[0], "deleted") for row in surplus_rows
    ]
    assert_rows_equal(collect_repair_actions(receipts), expected)
    assert receipts.agg(F.max("n_rows")).first()[0] <= 4
    assert_delivered(database, folder)
    assert not collect_repair_actions(
        repair_store(database, COLLECTION, make_mirror_store(folder))
    )
    add_rows(database, 1)
    export_collection(database, COLLECTION, make_mirror_store(folder))
    assert count_sent_rows(database) == 600 + len(expected) + 1


@pytest.mark.parametrize("key", ["id * 3", "xxhash64(id)", "string(id)"])
def test_hash_tree_filters_to_mismatched_key_ranges(spark, key):
    expected_df = spark.range(300_000).selectExpr(
        "id", f"{key} AS key", "xxhash64(id, 1) AS digest"
    )
    actual_df = expected_df.where("id <> 7").withColumn(
        "digest", F.expr("if(id = 150000, 0, digest)")
    )
    candidates = digests.filter_to_mismatched_ranges(
        digests.union_expected_and_actual(expected_df, actual_df), "key"
    )
    assert candidates.count() <= 2 * digests.LEAF_ROWS
    mismatches = digests.find_mismatched_keys(candidates, "key", F.max("id")).drop(
        "key"
    )
    assert_rows_equal(mismatches, [("missing", 7), ("altered", 150_000)])


def test_hash_tree_needs_no_extra_passes_for_gaps_between_key_ranges(
    spark, monkeypatch
):
    for name in ("unequal_groups", "cut_lineage"):
        monkeypatch.setattr(digests, name, Mock(wraps=getattr(digests, name)))
    key_expr = "shiftleft(id div 5000, 40) + id % 5000 AS key"
    df = spark.range(20_000).selectExpr("id", key_expr, "xxhash64(id) AS digest")
    combined_df = digests.union_expected_and_actual(df, df.where("id % 5000 <> 7"))
    candidates = digests.filter_to_mismatched_ranges(combined_df, "key")
    assert candidates.count() <= 4 * digests.LEAF_ROWS
    mismatches = digests.find_mismatched_keys(candidates, "key", F.max("id")).drop(
        "key"
    )
    assert_rows_equal(
        mismatches, [("missing", row_id) for row_id in range(7, 20_000, 5000)]
    )
    assert (digests.unequal_groups.call_count, digests.cut_lineage.call_count) == (2, 0)


def test_hash_tree_handles_null_duplicate_extreme_keys_and_empty_input(spark):
    def find_mismatches(expected_df, actual_df):
        candidates = digests.filter_to_mismatched_ranges(
            digests.union_expected_and_actual(expected_df, actual_df), "key"
        )
        return digests.find_mismatched_keys(candidates, "key")

    key_expr = f"CASE WHEN id < 600 THEN 5 WHEN id = 600 THEN {-(2**63)}L WHEN id > 1200 THEN id END"
    df = spark.range(2000).selectExpr(
        "id", f"{key_expr} AS key", "xxhash64(id) AS digest"
    )
    mismatches = find_mismatches(df, df.where("id NOT IN (0, 600, 700, 1500)"))
    assert_rows_equal(
        mismatches, [(5, "altered"), (-(2**63), "missing"), (1500, "missing")]
    )
    assert find_mismatches(df, df.where("id <> 700")).isEmpty()
    assert find_mismatches(df.limit(0), df.limit(0)).isEmpty()


def test_repair_rereads_only_files_with_rows_to_resend(database, folder, monkeypatch):
    add_rows(database, 80, files=8)
    export_collection(
        database, COLLECTION, VectorStore("folder", {"path": str(folder)})
    )
    corrupt_store(folder, lost=[database.read(COLLECTION.name).first().id])
    scanned_row_counts = []
    monkeypatch.setattr(
        reconcile,
        "send",
        lambda *args: scanned_row_counts.append(rows_scanned(args[-1])),
    )
    repair_store(database, COLLECTION, make_mirror_store(folder))
    assert scanned_row_counts == [10]


@pytest.mark.parametrize("pattern", [COLLECTION.name, "*/*.parquet"])
def test_export_repopulates_dropped_or_truncated_store(database, folder, pattern):
    add_rows(database, 10)
    export_collection(database, COLLECTION, make_mirror_store(folder))
    for path in list(folder.glob(pattern)):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)
    export_collection(database, COLLECTION, make_mirror_store(folder))
    assert_delivered(database, folder)


def test_changing_store_option_leaves_no_duplicate_or_stale_rows(
    database, folder, tmp_path
):
    def export_to_stores(password: str) -> None:
        options = {"path": str(tmp_path / "appending"), "password": password}
        export_collection(
            database, COLLECTION, make_mirror_store(folder, password=password)
        )
        append_store = VectorStore("folder", options, delivery=AT_LEAST_ONCE)
        export_collection(database, COLLECTION, append_store)

    add_rows(database, 10)
    add_rows(database, 3)
    # Both passwords are dummy values.
    export_to_stores("first")
    maintenance.compact(database, POOLED)
    export_to_stores("second")
    assert_delivered(database, folder)
    assert (
        read_folder_store(
            database.spark, str(tmp_path / "appending"), COLLECTION
        ).count()
        == 13
    )
    assert count_sent_rows(database) == 13 + 13 + 3


def test_export_reconciles_untracked_non_empty_store(database, folder, tmp_path):
    other_database = Database(database.spark, str(tmp_path / "other"))
    add_rows(other_database, 12)
    export_collection(other_database, COLLECTION, make_mirror_store(folder))
    add_rows(database, 10)
    export_collection(database, COLLECTION, make_mirror_store(folder))
    assert_delivered(database, folder)
    assert count_sent_rows(database) == 2


def test_repair_empties_store_when_collection_has_no_files(database, folder):
    add_rows(database, 3)
    export_collection(database, COLLECTION, make_mirror_store(folder))
    with database.transaction() as transaction:
        transaction.overwrite(
            COLLECTION.name, transaction.read(COLLECTION.name).limit(0)
        )
    assert (
        len(
            collect_repair_actions(
                repair_store(database, COLLECTION, make_mirror_store(folder))
            )
        )
        == 3
    )
    assert_delivered(database, folder)


def test_cli_repairs_store_configured_in_job_file(spark, tmp_path, folder, capsys):
    assert (
        cli.main(
            write_job_file(tmp_path, type="folder", path=str(folder))
            + CUSTOM_ENCODER_ARGS
        )
        == 0
    )
    shutil.rmtree(folder / COLLECTION.name)
    repair_args = [
        "repair-store",
        "--config-path",
        f"{tmp_path}/job.yaml",
        f"{tmp_path}/out/main",
    ]
    for expected_output in ("2 rows restored\n", "the store is intact\n"):
        assert cli.main([*repair_args, POOLED.name]) == 0
        assert capsys.readouterr().out.endswith(expected_output)


def test_dry_run_reports_mismatches_without_writing(spark, tmp_path, folder, capsys):
    assert (
        cli.main(
            write_job_file(tmp_path, type="folder", path=str(folder))
            + CUSTOM_ENCODER_ARGS
        )
        == 0
    )
    database = Database(spark, f"{tmp_path}/out/main")
    missing_key = database.read(COLLECTION.name).first().id
    corrupt_store(folder, [missing_key], [(-7, "c.mp4", 0, [1.0] * 3)])
    paths_before = sorted(tmp_path.rglob("*"))
    mismatches = diff_store(database, COLOUR_COLLECTION, make_mirror_store(folder))
    assert_rows_equal(mismatches, [(missing_key, "missing"), (-7, "surplus")])
    dry_run_args = [
        "repair-store",
        "--dry-run",
        "--config-path",
        f"{tmp_path}/job.yaml",
        database.path,
    ]
    assert cli.main([*dry_run_args, POOLED.name]) == 0
    assert capsys.readouterr().out.endswith("1 rows missing, 1 rows surplus\n")
    with pytest.raises(ConfigError, match="has no"):
        diff_store(
            database, COLOUR_COLLECTION, make_mirror_store(tmp_path / "elsewhere")
        )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_interrupted_repair_raises_and_resumes_on_next_export(database, folder):
    add_rows(database, 10)
    export_collection(database, COLLECTION, make_mirror_store(folder))
    corrupt_store(folder, lost=[1], written=[(99, "c.mp4", 0, [1.0])])
    with pytest.raises(Exception, match="the answer was lost"):
        repair_store(database, COLLECTION, make_flaky_store(folder, 3, writers=1))
    assert count_files(folder, "opened-*") == count_files(folder, "closed-*")
    export_collection(database, COLLECTION, make_mirror_store(folder))
    assert_delivered(database, folder)


def test_repair_fails_for_at_least_once_or_unreadable_store(database, folder):
    add_rows(database, 1)
    with pytest.raises(ConfigError, match="its own keys"):
        repair_store(
            database, COLLECTION, VectorStore("folder", delivery=AT_LEAST_ONCE)
        )
    export_collection(database, COLLECTION, make_mirror_store(folder))
    (folder / COLLECTION.name / "0.parquet").write_text("junk")
    with pytest.raises(Exception, match="Parquet"):
        repair_store(database, COLLECTION, make_mirror_store(folder))
