"""Exercise the large-data code paths on small inputs by lowering all size thresholds."""

from __future__ import annotations

import pytest

from framevec.operators import clips, pooling, skew, timeline
from framevec.queries import frames, monitoring, retrieval, stored, videos, writing
from framevec.retrieval import matching, search, vector_set
from framevec.session import settings
from framevec.sources import decode
from tests import test_approximate_jobs as approximate
from tests.support.compare import assert_rows_equal
from tests.support.plans import LARGE_DATA_SETTINGS, get_query_plan


@pytest.fixture(autouse=True)
def small_limits(spark, monkeypatch):
    limits = [
        (skew, "BROADCAST_BYTES", 0),
        (skew, "ROWS_PER_TASK", 12),
        (skew, "MAX_SALTS", 5),
        (skew, "RANGE_PIECE", 7),
        (timeline, "POSITIONS_PER_BLOCK", 3),
        (timeline, "SLOTS_PER_BLOCK", 2),
        (clips, "REQUESTS_PER_BUNDLE", 5),
        (decode, "PICKS_PER_EXCERPT", 5),
        (decode, "FRAMES_PER_EXCERPT", 3),
        (clips, "FRAMES_PER_BLOCK", 50),
        (pooling, "SLICE_WIDTH", 12),
        (search, "SEARCHES_PER_PAGE", 12),
        (matching, "ROWS_PER_SHARD", 3),
        (vector_set, "FAN_IN", 3),
    ]
    for module, name, value in limits:
        monkeypatch.setattr(module, name, value)
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"},
    ):
        yield


@pytest.mark.parametrize(
    "job",
    [
        frames.trim_frames,
        frames.resample_frames,
        frames.cap_frames,
        frames.pad_frames,
        frames.select_clip_frames,
        videos.resolve_trim_windows,
        videos.load_requested_clips,
        videos.embed_requested_clips,
        videos.build_clip_model_inputs,
        stored.read_finished_features,
        stored.mean_pool_patches,
        stored.segment_video_scenes,
        stored.fetch_clip_features,
        stored.purge_removed_videos,
        writing.conform_records,
        monitoring.repeated_failures,
        retrieval.search_frames,
        retrieval.search_videos_by_patch,
    ],
)
def test_results_are_independent_of_size_limits(spark, awkward, job):
    result_df = job(spark, awkward.folder)
    assert "NestedLoop" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)
    assert_rows_equal(result_df, getattr(awkward, job.__name__)())


def test_skewed_cells_are_matched_in_blocks(spark, awkward):
    approximate.test_related_videos_are_mostly_the_true_ones(spark, awkward)


def test_partial_sums_use_tree_aggregation(spark, awkward):
    approximate.test_the_projection_keeps_what_the_principal_components_keep(
        spark, awkward
    )
