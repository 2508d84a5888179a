from __future__ import annotations

import pytest

from framevec import cli
from framevec.errors import ConfigError
from framevec.plans import resources
from tests.test_job_files import CUSTOM_ENCODER_ARGS, write_job_file


@pytest.mark.parametrize("has_gpus", [False, True])
def test_only_the_encoding_stage_asks_for_a_gpu(spark, tmp_path, monkeypatch, has_gpus):
    frame_class, profiles = type(spark.range(1)), {}
    map_in_arrow = frame_class.mapInArrow

    def noting(rows, function, schema, profile):
        profiles[function.__name__] = profile
        return map_in_arrow(rows, function, schema)

    monkeypatch.setattr(frame_class, "mapInArrow", noting)
    if has_gpus:
        monkeypatch.setattr(resources, "executors_have_gpus", lambda _: True)
    assert cli.main(write_job_file(tmp_path) + CUSTOM_ENCODER_ARGS) == 0

    needs = {
        stage: {name: request.amount for name, request in profile.taskResources.items()}
        for stage, profile in profiles.items()
        if profile
    }
    assert len(profiles) > 1 and needs == (
        {"_encode": {"cpus": 1, "gpu": 0.5}} if has_gpus else {}
    )


@pytest.mark.parametrize("tasks_per_gpu", [0, 1.5, "8"])
def test_a_share_that_is_no_count_is_refused(spark, tasks_per_gpu):
    with pytest.raises(ConfigError):
        resources.encoder_profile(spark, tasks_per_gpu)
