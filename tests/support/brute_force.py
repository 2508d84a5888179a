"""Expected results for the built-in jobs, computed with plain loops and no library code."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path
from types import SimpleNamespace as Record

import pyarrow.parquet as pq

from tests.support.expected.frames import FrameJobsReference
from tests.support.expected.monitoring import LogJobsReference
from tests.support.expected.searches import SearchJobsReference
from tests.support.expected.stored import StoredJobsReference
from tests.support.expected.videos import VideoJobsReference
from tests.support.expected.writing import WriteJobsReference


class BruteForceReference(
    VideoJobsReference,
    FrameJobsReference,
    WriteJobsReference,
    StoredJobsReference,
    LogJobsReference,
    SearchJobsReference,
):
    """Reference implementations of the jobs for a single archive.

    Each method named after a job returns its expected rows, excluding implementation-defined IDs.
    """

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @cache
    def table(self, name: str) -> list[Record]:
        return [
            Record(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def distinct(self, name: str, *key_columns: str) -> list[Record]:
        return list(
            {
                tuple(getattr(row, column) for column in key_columns): row
                for row in self.table(name)
            }.values()
        )

    def config(self, name: str) -> dict:
        return next(
            json.loads(row.config_text)
            for row in self.table("job_configs")
            if row.config_name == name
        )
