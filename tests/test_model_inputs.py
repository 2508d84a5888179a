from __future__ import annotations

import pytest

from framevec.encoders.colour import MeanColourEncoder
from framevec.operators import clips
from framevec.plans.frame_tables import REJECTED_REQUESTS, store_model_inputs
from framevec.queries.archive import Archive
from framevec.sources.folder import list_files
from tests.support import archives
from tests.support.builders import (
    make_file_rows,
    make_pixels,
    table,
    make_video,
    write_files,
)
from tests.support.compare import assert_rows_equal

FILES = {"a.mp4": make_video(range(10), 10)}


def make_requests_df(spark, *request_options: dict):
    rows = [
        {"request_id": i, "video_path": "a.mp4", **options}
        for i, options in enumerate(request_options)
    ]
    return table(spark, "load_requests", rows)


@pytest.fixture
def files(spark):
    return table(spark, "video_files", make_file_rows(FILES))


def test_each_folder_request_yields_model_input_or_one_rejection(
    spark, awkward, database, tmp_path
):
    archive = Archive(spark, awkward.folder)
    requests_df = archive.table("load_requests")
    files_df = list_files(
        spark, write_files(tmp_path / "videos", archives.video_files())
    )
    inputs_df = store_model_inputs(database, requests_df, files_df, archive.encoder())
    assert_rows_equal(inputs_df, awkward.build_clip_model_inputs(), tolerance=0)
    rejected_df = (
        database.read(REJECTED_REQUESTS.name)
        .where("reason IS NOT NULL")
        .select("request_id")
    )
    processed_df = inputs_df.select("request_id").distinct().union(rejected_df)
    assert_rows_equal(processed_df, requests_df.select("request_id").collect())


def test_load_clips_caps_and_pads_clips_of_any_length(spark, files):
    requests_df = make_requests_df(
        spark, {"fps": 1e12, "max_frames": 3, "temporal_factor": 2}
    )
    clips_df = clips.load_clips(requests_df, files, fit_length=True)
    expected = [(0, 0.0, False), (1, 4.0, False), (2, 9.0, False), (3, 9.0, True)]
    assert_rows_equal(clips_df.select("frame_id", "source_ts", "is_padding"), expected)


def test_unencodable_frame_fails_only_requests_that_include_it(spark, files, database):
    failing_pixels = make_pixels(7)

    class FailingEncoder(MeanColourEncoder):
        def patches(self, images):
            if any(image.tobytes() == failing_pixels for image in images):
                raise ValueError("not this one")
            return super().patches(images)

    requests_df = make_requests_df(spark, {}, {"end_time": 2.0})
    inputs_df = store_model_inputs(database, requests_df, files, FailingEncoder())
    assert_rows_equal(inputs_df.select("request_id", "frame_id"), [(1, 0), (1, 1)])
    assert_rows_equal(
        database.read(REJECTED_REQUESTS.name), [(0, "ValueError: not this one")]
    )


@pytest.mark.parametrize(("per_bundle", "n_bundles"), [(40, 1), (20, 2)])
def test_each_frame_is_encoded_once_per_request_bundle(
    spark, tmp_path, monkeypatch, per_bundle, n_bundles
):
    monkeypatch.setattr(clips, "REQUESTS_PER_BUNDLE", per_bundle)
    n_encoded = spark.sparkContext.accumulator(0)

    class CountingEncoder(MeanColourEncoder):
        def patches(self, images):
            n_encoded.add(len(images))
            return super().patches(images)

    requests_df = make_requests_df(spark, *[{"fps": 4.0, "max_frames": 30}] * 40)
    files_df = list_files(spark, write_files(tmp_path, FILES))
    assert (
        len(
            clips.build_model_inputs(requests_df, files_df, CountingEncoder()).collect()
        )
        == 40 * 30
    )
    assert n_encoded.value == 10 * n_bundles
