"""Helpers for inspecting Spark query plans and execution metrics."""

from __future__ import annotations

import contextlib
import io
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.operators import skew
from framevec.session import cut_and_measure, settings
from framevec.sinks.database import FILE, Snapshot

# Disable partition coalescing and automatic broadcasts so test data is partitioned like large data.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_query_plan(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(rows: DataFrame) -> int:
    return _sum_operator_metric(rows, "Exchange", "shuffleRecordsWritten")


def rows_scanned(rows: DataFrame) -> int:
    return _sum_operator_metric(rows, "Scan parquet", "numOutputRows")


def _sum_operator_metric(rows: DataFrame, operator: str, metric: str) -> int:
    """Execute a DataFrame and sum a metric for one operator type, skipping broadcast subtrees."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows = rows.select("*")
        rows.collect()
    total = 0
    nodes = [rows._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() != "BroadcastExchange":
            nodes += (node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName().startswith(operator):
            total += node.metrics().apply(metric).value()
    return total


def largest_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def track_lookup_files(monkeypatch) -> dict[int, set[str]]:
    """Patch ``Snapshot.read_near`` to record the files that lookups read, by snapshot version."""
    files_by_version = defaultdict(set)
    read_near = Snapshot.read_near

    def read_near_spy(snapshot, *args):
        df = read_near(snapshot, *args)
        files_by_version[snapshot.version].update(
            file for (file,) in df.select(FILE).collect()
        )
        return df

    monkeypatch.setattr(Snapshot, "read_near", read_near_spy)
    return files_by_version


def track_lookup_scan_counts(monkeypatch) -> list[int]:
    """Patch ``skew.cut_and_measure`` to record how many rows are scanned to build each lookup."""
    scan_counts = []

    def cut_and_measure_spy(df, **metrics):
        scan_counts.append(rows_scanned(df))
        return cut_and_measure(df, **metrics)

    monkeypatch.setattr(skew, "cut_and_measure", cut_and_measure_spy)
    return scan_counts
