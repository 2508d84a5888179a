"""Tests for retries and failure isolation. All encoder failures are simulated."""

from __future__ import annotations

import ctypes
import os
import signal
import time
import uuid
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from framevec.encoders.colour import MeanColourEncoder
from framevec.encoders.linear import LinearGridEncoder
from framevec.features import POOLED
from framevec.operators.attempts import attempts
from framevec.operators.encode import encode_frames
from framevec.plans import ingest
from framevec.plans.ingest import Ingestion
from framevec.plans.ledger import LEDGER, QUARANTINED_VIDEOS, RUN_EVENTS
from framevec.plans.retries import RetryPolicy
from framevec.sources.decode import sample_videos
from framevec.sources.folder import scan_videos
from framevec.sources.tables import stream_table
from framevec.streaming import writers
from tests.support.builders import (
    make_file_rows,
    make_pixels,
    table,
    make_video,
    write_files,
)
from tests.support.compare import assert_rows_equal, collect_rows

# The test encoders identify each video by its frame height.
GOOD, SHAKY, HOPELESS = 6, 8, 10
FILES = {
    "good.mp4": make_video([0, 1], 2, height=GOOD),
    "shaky.mp4": make_video([0], 1, height=SHAKY),
    "hopeless.mp4": make_video([0, 1, 2], 3, height=HOPELESS),
    "junk.mp4": b"junk",
}
ALL_FRAME_KEYS = [("good.mp4", 0), ("good.mp4", 1), ("shaky.mp4", 0)]
ALL_FRAME_KEYS += [("hopeless.mp4", frame_id) for frame_id in range(3)]
NO_DELAY_RETRY_POLICY = RetryPolicy(pause_seconds=0)


def make_flaky_encoder(marker_dir: Path, crashes: bool = False) -> MeanColourEncoder:
    """Return an encoder that fails once on the SHAKY video and always on the HOPELESS video."""

    class FlakyEncoder(MeanColourEncoder):
        def patches(self, images):
            height = images.shape[1]
            marker_file = marker_dir / "has-failed"
            if height == HOPELESS and crashes:
                os.kill(os.getpid(), signal.SIGKILL)
            if height == HOPELESS or (height == SHAKY and not marker_file.exists()):
                if height == SHAKY:
                    marker_file.touch()
                raise MemoryError("out of device memory")
            return super().patches(images)

    return FlakyEncoder()


def make_broken_encoder(failure_mode: str) -> MeanColourEncoder:
    class BrokenEncoder(MeanColourEncoder):
        def patches(self, images):
            if failure_mode == "raises":
                raise MemoryError("out of device memory")
            if failure_mode == "crashes":
                os._exit(1)
            return super().patches(images) * np.nan

    return BrokenEncoder()


@pytest.fixture
def arrivals(spark, tmp_path):
    df = table(spark, "video_files", make_file_rows(FILES))
    df.coalesce(1).write.parquet(str(tmp_path / "video_files.parquet"))
    return stream_table(spark, tmp_path, "video_files")


def places(database) -> list[tuple]:
    return collect_rows(database.read(POOLED.collection_name).select(POOLED.place))


def read_quarantine_rows(database) -> list[tuple]:
    return collect_rows(
        database.read(QUARANTINED_VIDEOS.name).select("video_path", "stage", "n_tries")
    )


def wait_for(query, condition) -> None:
    deadline = time.time() + 240
    try:
        while not condition():
            assert time.time() < deadline
            query.awaitTermination(0.2)
    finally:
        query.stop()


def test_failed_videos_are_stored_once_or_quarantined(database, arrivals, tmp_path):
    ingestion = Ingestion(
        database,
        make_flaky_encoder(tmp_path),
        [POOLED.name],
        retries=NO_DELAY_RETRY_POLICY,
    )
    for _ in range(2):
        writers.ingest_videos(arrivals, ingestion)
        assert_rows_equal(places(database), ALL_FRAME_KEYS[:3])
        assert_rows_equal(
            read_quarantine_rows(database),
            [("hopeless.mp4", "encode", 3), ("junk.mp4", "probe", 1)],
        )
    attempt_counts = (
        attempts(database.read(RUN_EVENTS.name)).groupBy("video_path", "status").count()
    )
    assert_rows_equal(
        attempt_counts.where("video_path <> 'junk.mp4'"),
        [("good.mp4", "ok", 1), ("hopeless.mp4", "failed", 3)]
        + [("shaky.mp4", "failed", 1), ("shaky.mp4", "ok", 1)],
    )
    assert database.read(ingestion.queue.table.name).isEmpty()


def test_stream_retries_without_new_files_and_after_restart(
    database, arrivals, tmp_path
):
    def start_stream():
        policy = RetryPolicy(pause_seconds=5, growth=1)
        ingestion = Ingestion(
            database, make_flaky_encoder(tmp_path), [POOLED.name], retries=policy
        )
        return ingestion.queue, writers.ingest_videos(
            arrivals, ingestion, every="1 second"
        )

    queue, query = start_stream()
    wait_for(query, lambda: queue.next_due(database.snapshot()))
    assert ("hopeless.mp4", "encode", 3) not in read_quarantine_rows(database)
    queue, query = start_stream()
    wait_for(query, lambda: queue.next_due(database.snapshot()) is None)
    assert_rows_equal(places(database), ALL_FRAME_KEYS[:3])
    assert ("hopeless.mp4", "encode", 3) in read_quarantine_rows(database)
    assert database.read(LEDGER.name).count() == 1 + 2 + 3 + 1


def test_retries_use_exponential_backoff_and_wait_until_due(
    spark, database, tmp_path, monkeypatch
):
    root = write_files(tmp_path / "videos", {"hopeless.mp4": FILES["hopeless.mp4"]})
    policy = RetryPolicy(pause_seconds=1000, growth=3)
    ingestion = Ingestion(
        database, make_flaky_encoder(tmp_path), [POOLED.name], retries=policy
    )
    attempt_times = [time.time()]
    monkeypatch.setattr("framevec.plans.retries.time", lambda: attempt_times[-1])
    ingestion.run(scan_videos(spark, root), "follow")
    while due_at := ingestion.queue.next_due(database.snapshot()):
        ingestion.retry_due()
        assert database.read(LEDGER.name).count() == len(attempt_times)
        attempt_times.append(due_at)
        ingestion.retry_due()
    assert [round(after - before) for before, after in pairwise(attempt_times)] == [
        1000,
        3000,
    ]


def test_successful_run_removes_video_from_retry_queue(spark, database, tmp_path):
    videos = scan_videos(spark, write_files(tmp_path / "videos", FILES))
    failing_ingestion = Ingestion(
        database,
        make_flaky_encoder(tmp_path),
        [POOLED.name],
        retries=RetryPolicy(3, 1000),
    )
    failing_ingestion.run(videos, "follow")
    assert failing_ingestion.queue.next_due(database.snapshot())
    Ingestion(database, MeanColourEncoder(), [POOLED.name]).run(videos, "resume")
    assert failing_ingestion.queue.next_due(database.snapshot()) is None
    assert_rows_equal(places(database), ALL_FRAME_KEYS)


@pytest.mark.parametrize(
    ("source", "how"),
    [("table", "raises"), ("table", "crashes"), ("folder", "gives NaN")],
)
def test_broken_encoder_fails_stream_without_consuming_attempts(
    database, arrivals, tmp_path, source, how
):
    def run_stream(encoder) -> None:
        ingestion = Ingestion(
            database, encoder, [POOLED.name], retries=NO_DELAY_RETRY_POLICY
        )
        if source == "table":
            writers.ingest_videos(arrivals, ingestion)
        else:
            query = writers.watch_folder(root, ingestion, every="1 hour")
            wait_for(query, lambda: query.recentProgress)

    root = write_files(tmp_path / "videos", FILES)
    with pytest.raises(StreamingQueryException, match="fails whatever the picture"):
        run_stream(make_broken_encoder(how))
    assert database.read(LEDGER.name).isEmpty()
    run_stream(MeanColourEncoder())
    assert_rows_equal(places(database), ALL_FRAME_KEYS)
    assert database.read(LEDGER.name).count() == len(FILES)


def test_device_failure_retries_task_without_consuming_video_attempts(
    database, arrivals
):
    class DeviceFailureEncoder(MeanColourEncoder):
        def patches(self, images):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the device is lost")
            return super().patches(images)

    writers.ingest_videos(
        arrivals, Ingestion(database, DeviceFailureEncoder(), [POOLED.name])
    )
    assert_rows_equal(places(database), ALL_FRAME_KEYS)
    assert database.read(LEDGER.name).count() == len(FILES)


def test_sticky_device_error_does_not_fail_other_videos(spark):
    class StickyErrorEncoder(MeanColourEncoder):
        is_spoilt = False

        def patches(self, images):
            self.is_spoilt |= images.shape[1] == GOOD
            if self.is_spoilt:
                raise RuntimeError("an assertion failed on the device")
            return super().patches(images)

    frames = sample_videos(table(spark, "video_files", make_file_rows(FILES)), tasks=1)
    encoded_df = encode_frames(
        frames, StickyErrorEncoder(), [POOLED.name], whole_videos=True, guarded=True
    )
    assert_rows_equal(
        encoded_df.where("note IS NULL").select(POOLED.place), ALL_FRAME_KEYS[2:]
    )


def test_encoder_crash_fails_only_the_offending_video(spark, database, tmp_path):
    files = FILES | {
        f"{number}.mp4": make_video([0], 1, seed=number) for number in range(20)
    }
    (tmp_path / "has-failed").touch()
    ingestion = Ingestion(
        database, make_flaky_encoder(tmp_path, crashes=True), [POOLED.name]
    )
    ingestion.run(table(spark, "video_files", make_file_rows(files)))
    assert_rows_equal(
        read_quarantine_rows(database),
        [("hopeless.mp4", "encode", 1), ("junk.mp4", "probe", 1)],
    )
    assert (
        database.read(LEDGER.name).where("reason LIKE '%process ended%-9'").count() == 1
    )
    assert len(places(database)) == 3 + 20


def test_encoder_timeout_fails_only_the_offending_video(spark, database):
    class HangingEncoder(MeanColourEncoder):
        def patches(self, images):
            if images.shape[1] == HOPELESS:
                # Sleep while holding the GIL to simulate a hung native call.
                ctypes.PyDLL(None).sleep(600)
            return super().patches(images)

    ingestion = Ingestion(database, HangingEncoder().with_timeout(2), [POOLED.name])
    run = ingestion.run(table(spark, "video_files", make_file_rows(FILES)))
    assert_rows_equal(places(database), ALL_FRAME_KEYS[:3])
    assert_rows_equal(
        read_quarantine_rows(database),
        [("hopeless.mp4", "encode", 1), ("junk.mp4", "probe", 1)],
    )
    assert (
        run.outcomes().where("reason LIKE '%no answer within 2 seconds'").count() == 1
    )


@pytest.mark.parametrize(("cell_budget", "first_call"), [(None, 2048), (384, 64)])
def test_batch_size_is_halved_until_it_fits_device_memory(
    spark, tmp_path, cell_budget, first_call
):
    def record_and_check_batch(batch_size: int) -> None:
        (tmp_path / f"{batch_size}-{uuid.uuid4().hex}").touch()
        if batch_size > 20:
            raise RuntimeError("the device is out of memory")

    class LowMemoryEncoder(LinearGridEncoder):
        def encode(self, images, features):
            record_and_check_batch(len(images))
            return super().encode(images, features)

        def packed_patches(self, images, grids):
            record_and_check_batch(len(images))
            return super().packed_patches(images, grids)

    def encode_and_collect(encoder_class: type) -> list[tuple]:
        encoder = encoder_class(np.eye(12), np.zeros(12))
        encoded_df = encode_frames(
            frames, encoder, [POOLED.name], cell_budget=cell_budget
        )
        return collect_rows(encoded_df.select("number", "vectors", "note"))

    rows = [(number, 4, 6, make_pixels(number)) for number in range(2048)]
    frames = spark.createDataFrame(
        rows, "number INT, height INT, width INT, pixels BINARY"
    )
    frames = frames.coalesce(1)
    assert_rows_equal(
        encode_and_collect(LowMemoryEncoder), encode_and_collect(LinearGridEncoder)
    )
    calls_by_batch_size = Counter(
        int(path.name.partition("-")[0]) for path in tmp_path.iterdir()
    )
    oom_batch_sizes = [2**exponent for exponent in range(5, first_call.bit_length())]
    assert calls_by_batch_size == dict.fromkeys(oom_batch_sizes, 1) | {16: 2048 // 16}


def test_whole_wave_reruns_in_isolation_when_tasks_are_not_retried(
    spark, database, tmp_path, monkeypatch
):
    def fail_unless_isolated(*args, isolated, **kwargs):
        if not isolated:
            raise RuntimeError("Python worker exited unexpectedly (crashed)")
        return encode_frames(*args, isolated=isolated, **kwargs)

    monkeypatch.setattr(ingest, "encode_frames", fail_unless_isolated)
    ingestion = Ingestion(
        database, make_flaky_encoder(tmp_path, crashes=True), [POOLED.name]
    )
    run = ingestion.run(table(spark, "video_files", make_file_rows(FILES)))
    reasons = dict(collect_rows(run.outcomes().select("video_path", "reason")))
    assert reasons["shaky.mp4"] == "MemoryError: out of device memory"
    assert "process ended" in reasons["hopeless.mp4"]
    assert_rows_equal(places(database), ALL_FRAME_KEYS[:2])
