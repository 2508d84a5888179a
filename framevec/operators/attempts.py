"""Derive attempt outcomes, pending videos and run metrics from the run log.

An *attempt* is the set of log events with the same run, phase and video path. Its status is
``failed`` if it has an error event, otherwise ``ok`` if it has a finish event, otherwise ``open``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.operators.skew import LookupTable

ATTEMPT_KEY = ["run_id", "phase", "video_path"]
ERROR_KINDS = ("error", "insert_error", "model_error")

_RUN_KEY = ["run_id", "phase"]
_VIDEO_KEY = ["phase", "video_path"]


def when_kind(kind: str, value: Column | str) -> Column:
    """Return ``value`` for events of the given kind, and null otherwise."""
    return F.when(
        F.col("event_kind") == kind, F.col(value) if isinstance(value, str) else value
    )


def _if_ok(value: str) -> Column:
    return F.expr(f"if(status = 'ok', {value}, NULL)")


def elapsed_micros() -> Column:
    return F.unix_micros("ended_at") - F.unix_micros("began_at")


def attempts(events: DataFrame) -> DataFrame:
    """Return one row per attempt, with its status, timestamps, frame count, device and first error.

    Every aggregate is a min or max, so duplicate and late-arriving events need no special handling.
    """

    def get_earliest_value(kind: str, column: str) -> Column:
        return F.min(when_kind(kind, F.struct("logged_at", "event_id", column)))[column]

    status_sql = """
        CASE WHEN bool_or(event_kind = 'error') THEN 'failed'
             WHEN bool_or(event_kind = 'finish') THEN 'ok'
             ELSE 'open' END"""
    return (
        events.where("video_path IS NOT NULL")
        .groupBy(ATTEMPT_KEY)
        .agg(
            F.expr(status_sql).alias("status"),
            F.min(when_kind("start", "logged_at")).alias("began_at"),
            F.max(when_kind("finish", "logged_at")).alias("ended_at"),
            F.max(when_kind("loaded", "n_items")).alias("n_frames"),
            get_earliest_value("error", "detail").alias("error_detail"),
            get_earliest_value("start", "device").alias("device"),
        )
    )


def summarize_attempt_history(events: DataFrame) -> DataFrame:
    """Count the attempts per phase and video path, and summarize the successful ones, if any.

    ``last_ok_run`` and ``logged_frames`` come from the latest successful attempt, and
    ``last_began`` is the latest start time of any successful attempt.
    """
    return (
        attempts(events)
        .groupBy(_VIDEO_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.expr("bool_or(status = 'ok')").alias("is_finished"),
            F.max(_if_ok("began_at")).alias("last_began"),
            F.max(_if_ok("run_id")).alias("last_ok_run"),
            F.max_by("n_frames", _if_ok("run_id")).alias("logged_frames"),
        )
    )


def finished_videos(events: DataFrame, phase: int) -> LookupTable:
    """Return the video paths that succeeded in ``phase``, with ``is_finished`` and ``last_began``."""
    finished = summarize_attempt_history(events.where(F.col("phase") == phase)).where(
        "is_finished"
    )
    return LookupTable(
        finished.select("video_path", "is_finished", "last_began"), ["video_path"]
    )


def is_fresh() -> Column:
    """Check whether a successful attempt started at or after the file's last modification."""
    return F.expr("(last_began >= modified_at) IS TRUE")


def pending_videos(
    videos: DataFrame, events: DataFrame, phases: Sequence[int]
) -> DataFrame:
    """Return the videos to process per phase, with a reason: ``new``, ``retry`` or ``changed``."""
    candidates = videos.select(
        F.explode(F.lit(list(phases))).alias("phase"),
        "video_path",
        "size_bytes",
        "modified_at",
    )
    reason = (
        F.when(F.col("n_attempts").isNull(), "new")
        .when(~F.col("is_finished"), "retry")
        .when(~is_fresh(), "changed")
    )
    with_history = candidates.join(
        summarize_attempt_history(events.where(F.col("phase").isin(*phases))),
        _VIDEO_KEY,
        "left",
    )
    return with_history.select(
        *_VIDEO_KEY,
        reason.alias("reason"),
        F.zeroifnull("n_attempts").alias("n_attempts"),
        "size_bytes",
    ).where("reason IS NOT NULL")


def run_report(events: DataFrame) -> DataFrame:
    """Count videos found, attempts by status, frames loaded and other errors per run and phase."""
    is_counted = F.col("event_kind").isin("found", "insert_error", "model_error")
    # Collapse uncounted events to one row per run and phase, so that each pair stays in the report.
    deduplicated_events = events.select(
        *_RUN_KEY,
        F.when(is_counted, F.col("event_id")).alias("event_id"),
        F.when(is_counted, F.col("event_kind")).alias("event_kind"),
        when_kind("found", "n_items").alias("n_found"),
    ).distinct()
    outcomes = attempts(events).select(*_RUN_KEY, "status", "n_frames")
    metrics = {
        "videos_found": "zeroifnull(sum(n_found))",
        "n_ok": "count_if(status = 'ok')",
        "n_failed": "count_if(status = 'failed')",
        "n_open": "count_if(status = 'open')",
        "frames_ok": "zeroifnull(sum(n_frames) FILTER (WHERE status = 'ok'))",
        "insert_errors": "count_if(event_kind = 'insert_error')",
        "model_errors": "count_if(event_kind = 'model_error')",
    }
    combined = deduplicated_events.unionByName(outcomes, allowMissingColumns=True)
    return combined.groupBy(_RUN_KEY).agg(
        *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )


def throughput_by_device(events: DataFrame) -> DataFrame:
    """Compute frames per second of busy time by phase and device, from timed successful attempts."""
    timed_attempts = attempts(events).where(
        "status = 'ok' AND n_frames IS NOT NULL AND ended_at > began_at AND device IS NOT NULL"
    )
    totals = timed_attempts.groupBy("phase", "device").agg(
        F.count("*").alias("n_attempts"),
        F.sum("n_frames").alias("n_frames"),
        (F.sum(elapsed_micros().cast("double")) / 1e6).alias("busy_seconds"),
    )
    return totals.withColumn(
        "frames_per_second", F.col("n_frames") / F.col("busy_seconds")
    )


def failure_streaks(events: DataFrame, min_failures: int = 2) -> DataFrame:
    """Return the videos that failed at least ``min_failures`` times since their last success."""
    outcomes = attempts(events).select(*ATTEMPT_KEY, "status")
    candidates = (
        outcomes.groupBy(_VIDEO_KEY)
        .agg(
            F.max(_if_ok("run_id")).alias("last_ok_run"),
            F.expr("count_if(status = 'failed')").alias("n_failed"),
        )
        .where(F.col("n_failed") >= min_failures)
    )
    failures = LookupTable(candidates, _VIDEO_KEY).join(
        outcomes.where("status = 'failed'")
    )
    return (
        failures.where("last_ok_run IS NULL OR run_id > last_ok_run")
        .groupBy(_VIDEO_KEY)
        .agg(
            F.count("*").alias("n_failures"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
        .where(F.col("n_failures") >= min_failures)
    )


def duration_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate duration percentiles of successful attempts per phase, in seconds.

    Uses a mergeable sketch. Each value is an observed duration with a rank error of at most
    ``n_attempts / accuracy``.
    """
    timed_attempts = attempts(events).where("status = 'ok' AND ended_at >= began_at")
    fractions = [percentile / 100 for percentile in percentiles]
    phase_stats = timed_attempts.groupBy("phase").agg(
        F.count("*").alias("n_attempts"),
        F.lit(list(percentiles)).alias("percent"),
        F.percentile_approx(elapsed_micros() / 1e6, fractions, accuracy).alias(
            "seconds"
        ),
    )
    quantiles = phase_stats.select(
        "phase", "n_attempts", F.inline(F.arrays_zip("percent", "seconds"))
    )
    return quantiles.select("phase", "percent", "n_attempts", "seconds")
