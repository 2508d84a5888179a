"""Jobs that write to a database are idempotent and can process their input incrementally."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED, TOKENS
from framevec.operators.versions import get_current_rows
from framevec.plans import maintenance
from framevec.plans.imports import (
    QUARANTINED_RECORDS,
    import_records,
    quarantine_invalid_records,
)
from framevec.plans.writers import QUARANTINED_MESSAGES, upsert_messages, write_messages
from framevec.queries.archive import Archive, get_declared_collection
from framevec.queries.writing import NOTE_COLLECTION, build_queue_collection
from tests.support.archives import make_note_record
from tests.support.builders import table
from tests.support.compare import assert_rows_equal, collect_rows, check_and_drop_ids


@pytest.fixture
def tables(spark, awkward) -> Archive:
    return Archive(spark, awkward.folder)


def test_replaying_queue_appends_only_new_messages(tables, awkward, database):
    messages = tables.table("feature_messages")
    collections = [
        build_queue_collection(feature) for feature in (PATCHES, POOLED, TOKENS)
    ]
    write_messages(database, messages.where("message_id % 2 = 0"), collections)
    write_messages(database, messages, collections)
    assert write_messages(database, messages, collections).isEmpty()
    reference_jobs = [
        awkward.write_patch_messages,
        awkward.write_pooled_messages,
        awkward.explode_token_messages,
    ]
    for collection, reference_job in zip(collections, reference_jobs):
        assert_rows_equal(
            check_and_drop_ids(database.read(collection.name)), reference_job()
        )
    quarantined_df = database.read(QUARANTINED_MESSAGES.name).drop("status")
    assert (
        not quarantined_df.isEmpty()
        and quarantined_df.exceptAll(messages.distinct()).isEmpty()
    )


def test_message_upsert_is_incremental_and_idempotent(tables, awkward):
    database = tables.writable_copy(PATCHES)
    messages = tables.table("feature_messages")
    for predicate in ("message_id % 2 = 1", "message_id % 2 = 0", "true"):
        with database.transaction() as transaction:
            upsert_messages(
                transaction,
                messages.where(predicate),
                PATCHES,
                get_declared_collection(database, PATCHES),
            )
    stored_df = get_current_rows(database.read(PATCHES.collection_name), PATCHES.place)
    assert_rows_equal(
        check_and_drop_ids(stored_df),
        [row[:-1] for row in awkward.upsert_patch_messages()],
    )


def test_import_is_idempotent(tables, awkward, database):
    records = tables.table("insert_records")
    collections = tables.config("imports").collections
    quarantine_invalid_records(database, records, collections)
    import_records(database, records, collections)
    snapshot_before = database.snapshot()
    import_records(database, records, collections)
    assert all(
        database.snapshot().paths(name) == snapshot_before.paths(name)
        for name in snapshot_before.table_names
    )
    assert check_and_drop_ids(database.read(PATCHES.collection_name)).count() == 2
    json_by_id = {
        row.record_id: row.record_json for row in awkward.table("insert_records")
    }
    rejected_rows = [
        (*row, json_by_id[row[0]])
        for row in awkward.conform_records()
        if row[1] != "ok"
    ]
    assert_rows_equal(
        database.read(QUARANTINED_RECORDS.name).drop("collection_name"), rejected_rows
    )


def test_keeps_latest_record_per_key_across_imports(spark, tables, database):
    collections = tables.config("imports").collections
    for record_id in (5, 9, 7):
        record_json = json.dumps(make_note_record(plays=record_id))
        record = dict(
            record_id=record_id,
            collection_name=NOTE_COLLECTION,
            record_json=record_json,
        )
        import_records(database, table(spark, "insert_records", [record]), collections)
    assert_rows_equal(
        database.read(NOTE_COLLECTION).select("note_id", "plays"), [(1, 9)]
    )


def test_maintenance_is_idempotent(tables):
    database = tables.writable_copy(PATCHES, POOLED)
    collection_names = [PATCHES.collection_name, POOLED.collection_name]

    def run_maintenance() -> int:
        maintenance.purge_removed(
            database, collection_names, tables.table("video_files")
        )
        maintenance.backfill_pooled(database, database.read(PATCHES.collection_name))
        return maintenance.compact(database, PATCHES).agg(F.sum("n_dropped")).first()[0]

    assert run_maintenance()
    rows_before = [collect_rows(database.read(name)) for name in collection_names]
    assert not run_maintenance()
    for name, rows in zip(collection_names, rows_before):
        assert_rows_equal(database.read(name), rows)


def test_preview_rejects_feature_without_collection(tables):
    with pytest.raises(ConfigError, match="not declared"):
        maintenance.preview(
            {POOLED.collection_name: tables.stored(POOLED)}, PATCHES.name
        )
