from __future__ import annotations

import os
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from framevec.encoders.colour import MeanColourEncoder
from framevec.errors import ConfigError
from framevec.features import PATCHES, POOLED, POOLER
from framevec.operators.attempts import attempts, run_report
from framevec.plans.ingest import Ingestion
from framevec.plans.ledger import (
    QUARANTINED_VIDEOS,
    REJECTED_ROWS,
    RUN_EVENTS,
    new_run_id,
)
from framevec.plans.pending import PendingVideos
from framevec.schema import Field
from framevec.sinks.database import Transaction
from framevec.sources.folder import scan_videos
from tests.support.builders import (
    make_file_rows,
    make_grid_encoder,
    timestamp_at,
    make_pixels,
    table,
    make_video,
    write_files,
)
from tests.support.compare import assert_rows_equal, collect_rows, check_and_drop_ids
from tests.support.plans import rows_scanned

# The corrupt file is synthetic test data.
FILES = {
    "a.mp4": make_video([0, 1, 2], 3, seed=1),
    "b.mp4": make_video([0, 1], 2, seed=2),
    "c.mp4": b"junk",
}
FAR_FUTURE = timestamp_at(100 * 365 * 86400)


def videos(spark, files: dict, **options):
    return table(spark, "video_files", make_file_rows(files, **options))


def outcomes(run) -> dict[str, tuple]:
    ledger_df = run.outcomes().select("video_path", "outcome", "n_frames", "n_rows")
    return {row[0]: row[1:] for row in collect_rows(ledger_df)}


def make_encoder_failing_on(pixels: bytes) -> MeanColourEncoder:
    class FailingEncoder(MeanColourEncoder):
        def patches(self, images):
            if any(image.tobytes() == pixels for image in images):
                raise MemoryError("out of device memory")
            return super().patches(images)

    return FailingEncoder()


def test_run_writes_ledger_quarantine_and_event_log(spark, database):
    run = Ingestion(database, make_grid_encoder(), [PATCHES.name], phase=4).run(
        videos(spark, FILES)
    )
    assert outcomes(run) == {
        "a.mp4": ("done", 3, 18),
        "b.mp4": ("done", 2, 12),
        "c.mp4": ("probe", None, 0),
    }
    (failure,) = database.read(QUARANTINED_VIDEOS.name).collect()
    assert (failure.video_path, failure.stage) == (
        "c.mp4",
        "probe",
    ) and "header" in failure.reason
    events_df = database.read(RUN_EVENTS.name)
    assert_rows_equal(run_report(events_df), [(run.run_id, 4, 3, 2, 1, 0, 5, 0, 0)])
    assert (
        attempts(events_df).where("device = 'cpu' AND ended_at > began_at").count() == 2
    )


def test_resume_skips_completed_videos_without_decoding(spark, database):
    ingestion = Ingestion(database, make_grid_encoder(), [POOLED.name])
    ingestion.run(videos(spark, FILES), "resume")
    rows_before = collect_rows(database.read(POOLED.collection_name))
    second_run = ingestion.run(
        videos(spark, FILES | {"a.mp4": b"", "c.mp4": make_video([0], 1)}), "resume"
    )
    assert outcomes(second_run) == {"c.mp4": ("done", 1, 1)}
    third_run = ingestion.run(videos(spark, FILES), "resume")
    assert not outcomes(third_run) and third_run.run_id > second_run.run_id
    assert_rows_equal(
        database.read(POOLED.collection_name).where("video_path <> 'c.mp4'"),
        rows_before,
    )


def test_refresh_replaces_only_modified_videos(spark, database):
    ingestion = Ingestion(database, make_grid_encoder(), [POOLED.name])
    ingestion.run(videos(spark, FILES), "refresh")
    modified_df = videos(
        spark, {"a.mp4": make_video([0], 1, seed=9)}, modified_at=FAR_FUTURE
    )
    run = ingestion.run(
        modified_df.union(videos(spark, {"b.mp4": FILES["b.mp4"]})), "refresh"
    )
    name = POOLED.collection_name
    stored_df = database.read(name).select(*POOLED.place, run.wrote(name))
    assert_rows_equal(
        stored_df, [("a.mp4", 0, True), ("b.mp4", 0, False), ("b.mp4", 1, False)]
    )


def test_partial_video_failure_keeps_existing_rows_and_writes_none(spark, database):
    features = [PATCHES.name, POOLED.name]
    Ingestion(database, MeanColourEncoder(), features).run(videos(spark, FILES))
    failing_ingestion = Ingestion(
        database, make_encoder_failing_on(make_pixels(1001)), features
    )
    run = failing_ingestion.run(videos(spark, FILES, modified_at=FAR_FUTURE), "refresh")
    assert outcomes(run)["a.mp4"] == ("encode", 3, 0) and outcomes(run)["b.mp4"] == (
        "done",
        2,
        14,
    )
    assert (
        run.outcomes().where("reason = 'MemoryError: out of device memory'").count()
        == 1
    )
    for name, rows_per_frame in (
        (PATCHES.collection_name, 6),
        (POOLED.collection_name, 1),
    ):
        counts_df = database.read(name).groupBy("video_path", run.wrote(name)).count()
        assert_rows_equal(
            counts_df,
            [("a.mp4", False, 3 * rows_per_frame), ("b.mp4", True, 2 * rows_per_frame)],
        )


def test_encoder_load_error_fails_job_without_committing(spark, database):
    class UnloadableEncoder(MeanColourEncoder):
        def load(self):
            raise OSError("the checkpoint is missing")

    with pytest.raises(Exception, match="the checkpoint is missing"):
        Ingestion(database, UnloadableEncoder(), [POOLED.name]).run(
            videos(spark, FILES)
        )
    assert database.read(RUN_EVENTS.name).isEmpty()


def test_crashed_tasks_are_retried_without_duplicating_rows(spark, database):
    class CrashingEncoder(MeanColourEncoder):
        def patches(self, images):
            if images.shape[1] == 6 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().patches(images)

    files = {f"{i}.mp4": make_video([0, 1], 2, height=4 + i % 3) for i in range(30)}
    run = Ingestion(database, CrashingEncoder(), [POOLED.name]).run(
        videos(spark, files)
    )
    assert set(outcomes(run).values()) == {("done", 2, 2)}
    stored_df = check_and_drop_ids(database.read(POOLED.collection_name)).select(
        POOLED.place
    )
    assert_rows_equal(
        stored_df, [(path, frame_id) for path in files for frame_id in (0, 1)]
    )


def test_out_of_range_frames_are_rejected_without_being_materialized(spark, database):
    oversized_files = {
        "endless.mp4": make_video([0, 32767, 32768, 40000], 1e12, height=2, width=2)
    }
    ingestion = Ingestion(database, MeanColourEncoder(), [POOLED.name])
    run = ingestion.run(videos(spark, oversized_files), "resume")
    assert outcomes(run) == {"endless.mp4": ("write", 10**12, 32768)}
    by_embedding = database.read(POOLED.collection_name).groupBy("frame_embeddings")
    ranges_df = by_embedding.agg(F.min("frame_id"), F.max("frame_id")).drop(
        "frame_embeddings"
    )
    assert_rows_equal(ranges_df, [(0, 32766), (32767, 32767)])
    rejected_df = database.read(REJECTED_ROWS.name).select(
        "first_frame", "n_frames", "reason"
    )
    assert_rows_equal(
        rejected_df, [(32768, 10**12 - 32768, "value does not fit frame_id INT16")]
    )
    assert not outcomes(ingestion.run(videos(spark, oversized_files), "resume"))


def test_invalid_vectors_keep_existing_rows_and_leave_videos_pending(spark, database):
    class NonFiniteEncoder(MeanColourEncoder):
        def patches(self, images):
            grid = super().patches(images)
            grid[:, 1, 2] = np.inf, np.nan, 0
            return grid

    class WrongDimensionEncoder(MeanColourEncoder):
        dim = None

        def patches(self, images):
            return MeanColourEncoder().patches(images)[..., :2]

    def refresh(encoder, modified_at):
        ingestion = Ingestion(
            database, encoder, [PATCHES.name], [PATCHES.collection(3)]
        )
        return ingestion.run(videos(spark, FILES, modified_at=modified_at), "refresh")

    rows_before = collect_rows(
        refresh(MeanColourEncoder(), timestamp_at(0)).rows(PATCHES.collection_name)
    )
    modified_at = datetime.now(UTC)
    run = refresh(NonFiniteEncoder(), modified_at)
    assert outcomes(run)["b.mp4"] == ("encode", 2, 0)
    assert_rows_equal(
        database.read(REJECTED_ROWS.name).groupBy("cell").count(), [(5, 5)]
    )
    with pytest.raises(Exception, match="vectors of width 2"):
        refresh(WrongDimensionEncoder(), modified_at)
    assert_rows_equal(database.read(PATCHES.collection_name), rows_before)

    run = refresh(MeanColourEncoder(), modified_at)
    assert outcomes(run)["a.mp4"] == ("done", 3, 18) and outcomes(run)["b.mp4"] == (
        "done",
        2,
        12,
    )
    assert database.read(PATCHES.collection_name).count() == len(rows_before)


MANY_FILES = {f"{i}.mp4": make_video([0], 1, seed=i) for i in range(24)}
HALF_MANY_FILES_BYTES = 12 * len(MANY_FILES["0.mp4"])


@pytest.fixture(params=["folder", "table of many files", "table without files"])
def many_videos(request, spark, tmp_path):
    if request.param == "folder":
        return scan_videos(spark, write_files(tmp_path / "videos", MANY_FILES))
    if request.param == "table without files":
        return videos(spark, MANY_FILES)
    videos(spark, MANY_FILES).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "table")
    )
    return spark.read.parquet(str(tmp_path / "table"))


def test_interrupted_run_resumes_after_last_committed_wave(
    database, many_videos, monkeypatch
):
    ingestion = Ingestion(
        database, make_grid_encoder(), [POOLED.name], wave_bytes=HALF_MANY_FILES_BYTES
    )
    ingestion.create_tables()
    original_commit = Transaction.commit

    def commit_then_fail(transaction, batch=None):
        original_commit(transaction, batch)
        raise SystemError("stopped")

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(Transaction, "commit", commit_then_fail)
        ingestion.run(many_videos, "resume")
    committed_paths = {
        row.video_path for row in database.read(POOLED.collection_name).collect()
    }
    assert 0 < len(committed_paths) < len(MANY_FILES)
    assert (
        outcomes(ingestion.run(many_videos, "resume")).keys()
        == MANY_FILES.keys() - committed_paths
    )
    assert_rows_equal(
        database.read(POOLED.collection_name).select("video_path"), zip(MANY_FILES)
    )
    assert_rows_equal(
        run_report(database.read(RUN_EVENTS.name)).select("videos_found"),
        [(24,), (24,)],
    )


@pytest.mark.parametrize("many_videos", ["table of many files"], indirect=True)
def test_waves_scan_each_table_file_once(spark, many_videos):
    waves = list(
        PendingVideos(many_videos, table(spark, "run_events", []), "append").waves(2)
    )
    assert (
        sum(map(rows_scanned, waves))
        == sum(wave.count() for wave in waves)
        == len(MANY_FILES)
    )


@pytest.mark.parametrize("newest", ["run-08", "run-99", "zz", "zz~9", "zz~2001"])
def test_new_run_id_sorts_after_logged_run_ids(spark, database, newest):
    with database.transaction() as transaction:
        transaction.append(RUN_EVENTS, table(spark, "run_events", [{"run_id": newest}]))
    assert new_run_id(database.snapshot()) > newest


@pytest.mark.parametrize(
    ("features", "collections"),
    [
        ([], None),
        (["motion_embedding"], None),
        ([POOLER.name], None),
        ([POOLED.name, POOLED.name], None),
        ([POOLED.name], [PATCHES.collection(8)]),
        ([POOLED.name], [POOLED.collection(9)]),
        ([POOLED.name], [POOLED.collection(8, Field("camera", "STRING"))]),
    ],
)
def test_invalid_arguments_fail_fast(database, tmp_path, features, collections):
    with pytest.raises(ConfigError):
        Ingestion(database, make_grid_encoder(), features, collections)
    assert not list(tmp_path.iterdir())
