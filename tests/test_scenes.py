from __future__ import annotations

import pytest

from framevec.errors import ConfigError
from framevec.operators.scenes import detect_scenes
from framevec.plans.maintenance import store_scenes
from tests.support.builders import table
from tests.support.compare import assert_rows_equal
from tests.support.plans import get_query_plan

# Consecutive valid frames have cosine similarities 1, 0.6, 1 and -1. A rerun superseded the first row.
VECTORS = [(1, [0, 9]), (0, [1, 0]), (1, [2, 0]), (2, [0, 0]), (5, [3, 4]), (9, [6, 8])]
VECTORS += [(10, [-3, -4])]


@pytest.fixture
def frames(spark):
    rows = [
        dict(
            id=row_id,
            video_path="a.mp4",
            frame_id=frame_id,
            frame_embeddings=list(map(float, vector)),
        )
        for row_id, (frame_id, vector) in enumerate(VECTORS)
    ]
    return table(spark, "stored_frames", rows)


def test_threshold_sets_boundaries_and_rerun_overwrites_scenes(database, frames):
    scenes_by_threshold = {
        0.95: [(0, 1, 2, [1.5, 0.0]), (5, 9, 2, [4.5, 6.0]), (10, 10, 1, [-3.0, -4.0])],
        0.6: [(0, 9, 4, [3.0, 3.0]), (10, 10, 1, [-3.0, -4.0])],
        -1: [(0, 10, 5, [1.8, 1.6])],
    }
    for threshold, scenes in scenes_by_threshold.items():
        expected = [
            ("a.mp4", scene_no, *scene) for scene_no, scene in enumerate(scenes)
        ]
        assert_rows_equal(store_scenes(database, frames, 2, threshold), expected)


@pytest.mark.parametrize("dim", [2, 1152])
def test_plan_has_one_shuffle_and_no_python_udfs(frames, dim):
    plan = get_query_plan(detect_scenes(frames, dim))
    assert (
        plan.count(") Exchange") == 1
        and "EvalPython" not in plan
        and "Arrow" not in plan
    )


def test_rejects_threshold_outside_cosine_range(frames):
    with pytest.raises(ConfigError):
        detect_scenes(frames, 2, 95)
