"""Check each built-in job that has a reference SQL query against DuckDB's result for that query."""

from __future__ import annotations

from importlib import resources

import duckdb
import pytest

from framevec.queries import (
    expected_sql,
    frames,
    monitoring,
    retrieval,
    stored,
    streams,
    writing,
)
from framevec.sources.tables import TABLE_COLUMNS, table_path
from tests.support.compare import assert_rows_equal

ARCHIVES = ["sf0.001", "awkward"]
SQL_QUERY_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in resources.files("framevec.queries").iterdir()
    if file.name.endswith(".sql")
)
MODULES = (frames, monitoring, retrieval, stored, streams, writing)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_job_matches_reference_sql(run_job, archive, name):
    job = next(getattr(module, name) for module in MODULES if hasattr(module, name))
    with duckdb.connect() as connection:
        for table_name in TABLE_COLUMNS:
            connection.read_parquet(table_path(archive.folder, table_name)).create_view(
                table_name
            )
        expected = connection.sql(expected_sql(name))
        result_df = run_job(job, archive.folder)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
