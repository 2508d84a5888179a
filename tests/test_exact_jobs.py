"""Test the built-in deterministic jobs against plain Python reference implementations."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from framevec.operators import timeline
from framevec.queries import (
    frames,
    stored,
    streams,
    videos,
    writing,
)
from framevec.sources.tables import read_table
from tests.support.compare import assert_rows_equal, collect_rows, check_and_drop_ids


@pytest.mark.parametrize(
    ("job", "table", "is_old"),
    [
        (writing.upsert_patch_messages, "stored_patches", "action = 'kept'"),
        (stored.backfill_pooled_features, "stored_frames", "NOT is_new"),
    ],
)
def test_merge_preserves_ids_of_unchanged_rows(spark, archive, job, table, is_old):
    df = job(spark, archive.folder)
    assert_rows_equal(check_and_drop_ids(df), getattr(archive, job.__name__)())
    for row_id, *natural_key, _, _ in collect_rows(df.where(is_old)):
        assert row_id == archive.current(table)[tuple(natural_key)].id


def test_recordings_can_be_resampled_at_any_rate(spark, archive):
    resampled_df = timeline.resample(
        read_table(spark, archive.folder, "source_frames"), fps=0.3
    )
    assert_rows_equal(resampled_df, archive.resample_frames(fps=0.3))


def test_half_precision_cast_matches_reference_exactly(spark, archive):
    df = writing.cast_half_precision(spark, archive.folder)
    assert_rows_equal(df, archive.cast_half_precision(), tolerance=0)


def test_import_preserves_all_dtypes(spark, archive):
    df = writing.import_typed_records(spark, archive.folder)
    idx = df.columns.index("extra")
    parsed = [
        (*row[:idx], [json.loads(row[idx])], *row[idx + 1 :])
        for row in collect_rows(df)
    ]
    assert_rows_equal(parsed, archive.import_typed_records(), tolerance=0)


def test_export_delivers_all_rows_within_batch_size_limit(spark, archive):
    df = writing.export_vector_batches(spark, archive.folder)
    assert_rows_equal(
        df.drop("batch_id", "batch_rows"), archive.export_vector_batches(), tolerance=0
    )
    for (_, size), count in Counter(
        collect_rows(df.select("batch_id", "batch_rows"))
    ).items():
        assert count == size <= 1000
