from __future__ import annotations

import functools
import os
from pathlib import Path

import pytest

from framevec.session import build_session
from framevec.sinks.database import Database
from tests.support import archives
from tests.support.brute_force import BruteForceReference


def pytest_addoption(parser):
    parser.addoption(
        "--archive",
        action="append",
        help="check the ready-made jobs on this folder (absolute, or under TEST_DATA_DIR) instead",
    )


def pytest_generate_tests(metafunc):
    if "archive" in metafunc.fixturenames:
        default_names = getattr(metafunc.module, "ARCHIVES", ["awkward"])
        names = metafunc.config.getoption("archive") or default_names
        metafunc.parametrize("archive", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    # Allow two attempts per task so tests can exercise task retries as on a cluster.
    session = build_session("local[*,2]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def run_job(spark):
    """Return a runner for built-in jobs that caches the result per job and input directory."""
    return functools.cache(lambda job, data_dir: job(spark, data_dir))


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def awkward(sample_dir, tmp_path_factory) -> BruteForceReference:
    """Return the reference for a small archive in which nearly every row is an edge case."""
    return BruteForceReference(
        archives.write_edge_case_archive(tmp_path_factory.mktemp("awkward"), sample_dir)
    )


@pytest.fixture(scope="session")
def archive(request, sample_dir, tmp_path_factory) -> BruteForceReference:
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param == "empty":
        return BruteForceReference(
            archives.write_archive(tmp_path_factory.mktemp("empty"), sample_dir, {})
        )
    return BruteForceReference(sample_dir.parent / request.param)


@pytest.fixture
def database(spark, tmp_path) -> Database:
    # The special characters verify that paths are never interpreted as glob patterns or URLs.
    return Database(spark, str(tmp_path / "data base [1]%20"))
