"""Streaming jobs that monitor the run log. Each batch rewrites only rows whose metrics changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framevec.operators.attempts import (
    ATTEMPT_KEY,
    ERROR_KINDS,
    elapsed_micros,
    when_kind,
)
from framevec.operators.versions import drop_copies
from framevec.schema import Table
from framevec.sinks.database import ROUTE_COLUMN, Database, Transaction
from framevec.streaming.runner import run_stream

INGEST_PROGRESS = Table(
    "ingest_progress",
    """interval_start TIMESTAMP, phase INT, n_started BIGINT, n_finished BIGINT,
    frames_loaded BIGINT, n_errors BIGINT""",
)
STALLED_ATTEMPTS = Table(
    "stalled_attempts",
    "run_id STRING, phase INT, video_path STRING, began_at TIMESTAMP, ended_at TIMESTAMP",
)
_CLEARED_ATTEMPTS = Table(
    "cleared_attempts", "run_id STRING, phase INT, video_path STRING"
)


def track_ingest_progress(
    events: DataFrame,
    database: Database,
    interval: str = "10 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate events and count starts, finishes, frames and errors per interval and phase."""
    database.create(INGEST_PROGRESS)
    event_kind = F.col("event_kind")
    progress = (
        events.select("event_id", "logged_at", "phase", "event_kind", "n_items")
        .transform(drop_copies, ["event_id"])
        .groupBy(
            F.window("logged_at", interval)["start"].alias("interval_start"), "phase"
        )
        .agg(
            F.count_if(event_kind == "start").alias("n_started"),
            F.count_if(event_kind == "finish").alias("n_finished"),
            F.zeroifnull(F.sum(when_kind("loaded", "n_items"))).alias("frames_loaded"),
            F.count_if(event_kind.isin(*ERROR_KINDS)).alias("n_errors"),
        )
    )

    def apply_batch(transaction: Transaction, updates: DataFrame) -> None:
        transaction.upsert(INGEST_PROGRESS, updates, ["interval_start", "phase"])

    return run_stream(
        progress, database, "progress", apply_batch, output_mode="update", every=every
    )


def flag_stalled_attempts(
    events: DataFrame,
    database: Database,
    timeout_seconds: int = 300,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of started attempts that are unfinished or exceeded ``timeout_seconds``.

    An attempt is removed as soon as an event shows it finished in time, even if the event is late.
    """
    database.create(STALLED_ATTEMPTS)
    attempts = (
        events.where("video_path IS NOT NULL AND event_kind IN ('start', 'finish')")
        .groupBy(ATTEMPT_KEY)
        .agg(
            F.min(when_kind("start", "logged_at")).alias("began_at"),
            F.max(when_kind("finish", "logged_at")).alias("ended_at"),
        )
    )
    is_unfinished_or_slow = F.col("ended_at").isNull() | (
        elapsed_micros() > timeout_seconds * 1_000_000
    )
    is_stalled = F.col("began_at").isNotNull() & is_unfinished_or_slow
    route = F.when(is_stalled, STALLED_ATTEMPTS.name).otherwise(_CLEARED_ATTEMPTS.name)

    def apply_batch(transaction: Transaction, updates: DataFrame) -> None:
        existing_paths = transaction.paths(STALLED_ATTEMPTS.name)
        routed = updates.withColumn(ROUTE_COLUMN, route)
        written = transaction.append_routed(
            [STALLED_ATTEMPTS], routed, staging=[_CLEARED_ATTEMPTS]
        )
        transaction.delete(
            STALLED_ATTEMPTS.name, written.select(ATTEMPT_KEY), among=existing_paths
        )

    return run_stream(
        attempts, database, "stalled", apply_batch, output_mode="update", every=every
    )
