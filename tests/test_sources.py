from __future__ import annotations

import shutil
import subprocess
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framevec.errors import BadVideoError, ConfigError
from framevec.operators.clips import load_clips
from framevec.plans.frame_tables import (
    REJECTED_REQUESTS,
    UNDECODABLE_VIDEOS,
    store_clips,
    store_frames,
)
from framevec.session import task_slots
from framevec.sources import decoders, folder
from framevec.sources.cuts import select_frames
from framevec.sources.decode import SamplingConfig, decode_videos, sample_videos
from framevec.sources.decoders import (
    AutoDecoder,
    FfmpegDecoder,
    RawDecoder,
    ProbedVideo,
)
from framevec.sources.folder import list_files, scan_videos
from framevec.sources.probe import probe
from framevec.sources.tables import read_table
from tests.support import archives
from tests.support.builders import (
    make_file_rows,
    make_pixels,
    table,
    make_video,
    write_files,
)
from tests.support.compare import assert_rows_equal
from tests.support.plain import resample_at_fps
from tests.support.plans import largest_partition_fraction


def test_listing_treats_paths_literally_and_does_not_follow_symlinks(spark, tmp_path):
    files = archives.video_files()
    root = write_files(tmp_path / "in [put]%20", files)
    (tmp_path / "in [put]%20" / "a" / "loop").symlink_to(root)
    files_df = list_files(spark, f"file:{root}/").select("video_path", "size_bytes")
    assert_rows_equal(
        files_df, [(path, len(data or b"")) for path, data in files.items()]
    )
    filtered_df = scan_videos(spark, root, [".WEBM", ".txt"]).select(
        "video_path", "suffix"
    )
    assert_rows_equal(
        filtered_df, [("b/not a video.webm", ".webm"), ("b.mp4/notes.txt", ".txt")]
    )


def test_deep_skewed_directory_tree_is_listed_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folder, "FOLDERS_PER_TASK", 2)
    paths = [f"most/{a}/{b}/x/y/z.mp4" for a in range(4) for b in range(5)] + [
        "few/z.mp4"
    ]
    videos_df = scan_videos(spark, write_files(tmp_path, dict.fromkeys(paths)))
    assert_rows_equal(videos_df.select("video_path"), zip(paths))


def test_flat_folder_listing_is_spread_across_partitions(spark, tmp_path):
    root = write_files(tmp_path, dict.fromkeys(f"{i}.mp4" for i in range(400)))
    files_df = list_files(spark, root)
    assert files_df.count() == 400 and largest_partition_fraction(
        files_df
    ) < 2 / task_slots(spark)


def test_unreadable_folder_raises_unless_skip_unreadable_is_set(monkeypatch):
    mock_fs = MagicMock(**{"get_file_info.side_effect": PermissionError})
    monkeypatch.setattr(folder, "open_file_system", lambda root: (mock_fs, root))
    assert not list(folder._walk("/videos", ["locked"], 0, skip_unreadable=True))
    with pytest.raises(PermissionError):
        list(folder._walk("/videos", ["locked"], 0, skip_unreadable=False))


def test_scan_accepts_empty_folder_and_rejects_missing_folder(spark, tmp_path):
    assert scan_videos(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ConfigError):
        scan_videos(spark, str(tmp_path / "missing"))


def test_probe_reports_missing_file_without_failing_others(spark, tmp_path):
    root = write_files(tmp_path, {"here.mp4": make_video([0], 1)})
    rows = [(name, f"{root}/{name}") for name in ("here.mp4", "gone.mp4")]
    probed_df = probe(spark.createDataFrame(rows, ["video_path", "location"]))
    expected = [("here.mp4", None, 6), ("gone.mp4", "read", None)]
    assert_rows_equal(probed_df.select("video_path", "failed_stage", "width"), expected)


def test_folder_and_table_sources_decode_identically(
    spark, awkward, database, tmp_path
):
    root = write_files(tmp_path / "videos", archives.video_files())
    assert_rows_equal(
        store_frames(database, scan_videos(spark, root)), awkward.decode_all_frames()
    )
    failed_df = (
        database.read(UNDECODABLE_VIDEOS.name)
        .where("reason IS NOT NULL")
        .select("video_path")
    )
    assert_rows_equal(
        failed_df, zip(awkward.videos().keys() - awkward.playable().keys())
    )

    requests_df = read_table(spark, awkward.folder, "load_requests")
    clips_df = store_clips(database, requests_df, list_files(spark, root))
    assert_rows_equal(clips_df, awkward.load_requested_clips())
    fulfilled_ids_df = clips_df.select("request_id").distinct()
    processed_ids_df = fulfilled_ids_df.union(
        database.read(REJECTED_REQUESTS.name).select("request_id")
    )
    assert_rows_equal(processed_ids_df, requests_df.select("request_id").collect())


def test_decode_failure_mid_file_stores_no_partial_frames(spark, database, tmp_path):
    class MidFileFailureDecoder(RawDecoder):
        def pictures(self, video, frame_nos, *args):
            if frame_nos[0]:
                raise BadVideoError("decode", "damaged data")
            return super().pictures(video, frame_nos, *args)

    files = {"long.mp4": make_video(range(100), 100), "short.mp4": make_video([0], 1)}
    manifest_df = scan_videos(spark, write_files(tmp_path / "videos", files))
    stored_df = store_frames(database, manifest_df, decoder=MidFileFailureDecoder())
    assert_rows_equal(stored_df.select("video_path"), [("short.mp4",)])


@pytest.mark.parametrize("in_folder", [False, True])
def test_sampling_spreads_long_video_across_partitions(spark, tmp_path, in_folder):
    files = {"long.mp4": make_video(range(6000), 6000, height=2, width=2)}
    videos_df = table(spark, "video_files", make_file_rows(files))
    if in_folder:
        videos_df = scan_videos(spark, write_files(tmp_path, files))
    frames_df = sample_videos(videos_df, tasks=8)
    assert (
        frames_df.agg(F.sum("n_repeats")).first()[0] == 6000
        and largest_partition_fraction(frames_df) < 0.25
    )


def test_decoding_spreads_long_and_frequently_requested_videos_across_partitions(spark):
    files_df = table(
        spark,
        "video_files",
        make_file_rows({"a.mp4": make_video(range(6000), 6000, 0, 2, 2)}),
    )
    frames_df = decode_videos(files_df, sampling=SamplingConfig(fps=None))
    assert (
        frames_df.where("note IS NULL").count() == 6000
        and largest_partition_fraction(frames_df) < 0.25
    )
    requests = [
        {"request_id": i, "video_path": "a.mp4", "start_time": i % 7.0, "end_time": 9.0}
        for i in range(4000)
    ]
    assert (
        largest_partition_fraction(
            load_clips(table(spark, "load_requests", requests), files_df)
        )
        < 0.25
    )


def test_precise_time_request_seeks_instead_of_decoding_from_start(spark, tmp_path):
    class SeekAssertingDecoder(RawDecoder):
        def pictures(self, video, frame_nos, height, width, seek):
            assert seek == frame_nos[0] - 0.5
            return super().pictures(video, frame_nos, height, width, seek)

    files_df = list_files(
        spark, write_files(tmp_path, {"a.mp4": make_video(range(500), 500)})
    )
    requests = [
        {
            "request_id": 1,
            "video_path": "a.mp4",
            "start_time": 100.0,
            "precise_time": True,
        }
    ]
    assert (
        load_clips(
            table(spark, "load_requests", requests), files_df, SeekAssertingDecoder()
        ).count()
        == 400
    )


@pytest.mark.parametrize("in_folder", [False, True])
def test_frames_are_downsampled_and_padded_on_load(
    spark, database, tmp_path, in_folder
):
    files = {
        "long.mp4": make_video(range(10), 10),
        "short.mp4": make_video([0], 2),
        "none.mp4": make_video([], 1),
    }
    videos_df = table(spark, "video_files", make_file_rows(files))
    if in_folder:
        videos_df = scan_videos(spark, write_files(tmp_path / "videos", files))
    stored_df = store_frames(
        database, videos_df, SamplingConfig(max_frames=3, temporal_factor=2)
    )
    expected_long = [
        ("long.mp4", *frame)
        for frame in zip(range(4), [0.0, 4.0, 9.0, 9.0], [0.0, 4.0, 9.0, 10.0])
    ]
    expected_short = [("short.mp4", 0, 0.0, 0.0), ("short.mp4", 1, 0.0, 1.0)]
    assert_rows_equal(
        stored_df.select("video_path", "frame_id", "source_ts", "ts"),
        expected_long + expected_short,
    )


def test_clip_size_limit_uses_actual_frame_count():
    clip_spec = {"start": 0.0, "stop": 1e10, "fps": 1.0}
    assert select_frames(np.array([1e10 - 3]), clip_spec)[1] == 3
    with pytest.raises(BadVideoError):
        select_frames(np.array([0.0]), clip_spec)


@given(
    times=st.sets(st.floats(-50, 3000), max_size=12).map(sorted),
    start=st.none() | st.floats(-60, 60),
    stop=st.floats(-60, 3100),
    fps=st.sampled_from([0.3, 1.0, 2.5]),
    limit=st.sampled_from([None, 5, 1024]),
)
def test_run_length_encoded_selection_matches_reference_resampling(
    times, start, stop, fps, limit
):
    frames_in_range = [
        (timestamp, frame_no)
        for frame_no, timestamp in enumerate(times)
        if timestamp < stop
    ]
    frames_in_range = [
        frame for frame in frames_in_range if start is None or frame[0] >= start
    ]
    expected = [frame_no for _, frame_no in resample_at_fps(frames_in_range, stop, fps)]
    runs, total = select_frames(
        np.array(times), {"start": start, "stop": stop, "fps": fps}, limit
    )
    assert total == runs["n_repeats"].sum() == len(expected)
    assert (
        np.repeat(runs["frame_no"], runs["n_repeats"])[:limit].tolist()
        == expected[:limit]
    )
    assert (
        runs["frame_id"].tolist()
        == (runs["n_repeats"].cumsum() - runs["n_repeats"]).tolist()
    )


def test_raw_decoder_reads_large_files_in_blocks(monkeypatch):
    monkeypatch.setattr(decoders, "BATCH_BYTES", 250)
    video = ProbedVideo(pa.py_buffer(make_video(range(10), 10)), height=4, width=6)
    assert RawDecoder().frame_times(video).tolist() == list(range(10))
    frames = RawDecoder().pictures(video, np.array([1, 1, 8]), 4, 6, None)
    assert [frame.tobytes() for frame in frames] == [
        make_pixels(1),
        make_pixels(1),
        make_pixels(8),
    ]


class TestFfmpegDecoder:
    """These tests use handwritten ffmpeg and ffprobe output in the format FFmpeg documents."""

    FILE = ProbedVideo("/videos/a b.mp4", 1080, 1920)

    @pytest.fixture
    def program(self, monkeypatch):
        process = subprocess.CompletedProcess([], 0, b"", b"")

        def fake_run(command, **kwargs):
            process.args = command
            return process

        monkeypatch.setattr(subprocess, "run", fake_run)
        return process

    def test_sorts_packet_timestamps_in_presentation_order(self, program):
        program.stdout = b"-0.1,-0.2,KD_\n0.0,-0.1,K__,\n\n0.2,0.0,___\nN/A,0.1,___\n"
        assert FfmpegDecoder().frame_times(self.FILE).tolist() == [0.0, 0.1, 0.2]

    @pytest.mark.parametrize(
        ("seek", "selection"), [(0.95, "eq(n,0)+eq(n,30)"), (None, "eq(n,29)+eq(n,59)")]
    )
    def test_scales_and_outputs_only_requested_frames(self, program, seek, selection):
        program.stdout = make_pixels(1) + make_pixels(2)
        frames = FfmpegDecoder().pictures(self.FILE, np.array([29, 29, 59]), 4, 6, seek)
        assert [frame.tobytes() for frame in frames] == [
            make_pixels(1),
            make_pixels(1),
            make_pixels(2),
        ]
        assert f"select='{selection}',scale=6:4:flags=bicubic" in program.args
        assert ("-ss" in program.args[: program.args.index(self.FILE.source)]) == bool(
            seek
        )

    def test_truncated_output_or_nonzero_exit_raises_bad_video_error(self, program):
        with pytest.raises(BadVideoError):
            FfmpegDecoder().pictures(self.FILE, np.array([0]), 4, 6, None)
        program.returncode, program.stderr = 1, b"moov atom not found\n"
        with pytest.raises(BadVideoError, match="moov atom"):
            FfmpegDecoder().header(self.FILE.source)

    def test_missing_executable_is_fatal_only_when_ffmpeg_is_explicitly_selected(
        self, tmp_path
    ):
        unavailable_decoder = FfmpegDecoder(ffprobe=[str(tmp_path / "no-such-program")])
        location = write_files(tmp_path, {"a.mp4": b"compressed"}) + "/a.mp4"
        with pytest.raises(FileNotFoundError):
            unavailable_decoder.header(location)
        with pytest.raises(BadVideoError, match="not installed"):
            AutoDecoder(unavailable_decoder).header(location)


@pytest.mark.skipif(not shutil.which("ffmpeg"), reason="FFmpeg is not installed")
@pytest.mark.parametrize("suffix", [".mp4", ".avi", ".mov", ".mkv"])
def test_seeking_matches_sequential_decoding_on_real_file(tmp_path, suffix):
    video = ProbedVideo(str(tmp_path / f"clip{suffix}"), 48, 64)
    decoder = FfmpegDecoder()
    command = (
        "ffmpeg -v error -f lavfi -i testsrc=duration=4:size=64x48:rate=10 -c:v mpeg4"
    )
    subprocess.run([*command.split(), video.source], check=True)
    times = decoder.frame_times(video)
    frame_nos = np.array([19, 29, 39])
    frames_with_seek = decoder.pictures(video, frame_nos, 24, 32, times[18:20].mean())
    assert (
        len(times) == 40
        and (frames_with_seek == decoder.pictures(video, frame_nos, 24, 32, None)).all()
    )
