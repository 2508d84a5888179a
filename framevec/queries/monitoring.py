"""Monitoring reports built from the ingestion run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framevec.operators import attempts
from framevec.plans.ledger import store_attempts
from framevec.queries.archive import PHASES, Archive
from framevec.sources.tables import read_table, read_videos


def _read_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events")


def build_attempt_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with one outcome per run, phase and video."""
    return store_attempts(
        Archive(spark, data_dir).new_database("ledger"),
        _read_run_events(spark, data_dir),
    )


def list_pending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, failed and modified videos pending for the next run, per phase."""
    videos = read_videos(spark, data_dir)
    phases = sorted(PHASES.values())
    return attempts.pending_videos(videos, _read_run_events(spark, data_dir), phases)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run and phase: videos found, finished, failed and incomplete, plus errors."""
    return attempts.run_report(_read_run_events(spark, data_dir))


def device_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frames per second of busy time by device and phase, to identify slow accelerators."""
    return attempts.throughput_by_device(_read_run_events(spark, data_dir))


def repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that fail in consecutive runs and should be fixed or excluded from retries."""
    return attempts.failure_streaks(_read_run_events(spark, data_dir))


def approx_attempt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of per-video processing time for each phase."""
    return attempts.duration_quantiles(_read_run_events(spark, data_dir))
