"""Predefined jobs over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables described in :mod:`framevec.sources.tables` and is never modified.
Jobs that write create a new database under the session's shared scratch directory and return the
data read back from it. To write to a custom location, call the underlying functions directly.

Each ``.sql`` file in this package is a DuckDB query for the expected result of the job of the same
name.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """Return the DuckDB reference query that a job's result is tested against."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
