"""Audit tables that an ingestion maintains alongside its collections."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.notes import NOTE_SQL_TYPE
from framevec.operators.attempts import attempts
from framevec.operators.encode import NO_CELLS_REASON
from framevec.operators.skew import highest
from framevec.schema import Table
from framevec.sinks.database import ROUTE_COLUMN, Database, Snapshot
from framevec.sources.tables import TABLE_COLUMNS

_ATTEMPT_KEY_DDL = "run_id STRING, phase INT, video_path STRING"

RUN_EVENTS = Table("run_events", TABLE_COLUMNS["run_events"], auto_key="event_id")
LEDGER = Table(
    "video_ledger",
    f"{_ATTEMPT_KEY_DDL}, outcome STRING, n_frames BIGINT, n_rows BIGINT, reason STRING",
)
QUARANTINED_VIDEOS = Table(
    "quarantined_videos",
    f"{_ATTEMPT_KEY_DDL}, stage STRING, reason STRING, n_tries INT",
)
# Each row covers one cell across ``n_frames`` consecutive frames, starting at ``first_frame``.
REJECTED_ROWS = Table(
    "rejected_rows",
    f"{_ATTEMPT_KEY_DDL}, collection STRING, first_frame BIGINT, n_frames BIGINT, cell INT, reason STRING",
)
ATTEMPT_LEDGER = Table(
    "attempt_ledger",
    f"""{_ATTEMPT_KEY_DDL}, status STRING, began_at TIMESTAMP, ended_at TIMESTAMP, n_frames INT,
    error_detail STRING""",
)
NOTES = Table("notes", f"video_path STRING, note {NOTE_SQL_TYPE}")
AUDIT_TABLES = (LEDGER, QUARANTINED_VIDEOS, RUN_EVENTS)

# Pipeline stages, in order. A video's outcome is its first failed stage, or "done" if none failed.
STAGES = ("read", "probe", "decode", "encode", "write")

NOT_FINITE_REASON = "the encoder gave a vector that is not finite"

# True for ledger rows whose video was fully encoded, so its output is final.
IS_TERMINAL = f"(outcome IN ('done', 'write') OR reason = '{NO_CELLS_REASON}')"
ENCODER_FAILED = f"(outcome = 'encode' AND reason <> '{NO_CELLS_REASON}')"


def get_latest_run_id(snapshot: Snapshot) -> str | None:
    """Return the latest run ID in the run log, or ``None`` if there are no runs."""
    if snapshot.has_table(RUN_EVENTS.name) and snapshot.paths(RUN_EVENTS.name):
        return highest(snapshot.read(RUN_EVENTS.name), "run_id")
    return None


def new_run_id(snapshot: Snapshot) -> str:
    """Generate a timestamp-based run ID that sorts after every ID in the run log."""
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:6]}"
    latest = get_latest_run_id(snapshot)
    candidates = (
        f"run-{suffix}",
        f"{(latest or '').partition('~')[0]}~{suffix}",
        f"{latest}~{suffix}",
    )
    return next(run_id for run_id in candidates if latest is None or run_id > latest)


def summarize_outcomes(written: DataFrame) -> DataFrame:
    """Aggregate the written rows and notes into one outcome per video, without reading vectors."""
    # Pre-aggregate so the bulk of the rows use a hash aggregate and only the few left are sorted.
    counts = written.groupBy("video_path", "reason", "note").count()
    counts = counts.selectExpr(
        "video_path",
        "note",
        f"coalesce(note.stage, if(reason = '{NOT_FINITE_REASON}', 'encode', 'write')) AS stage",
        "coalesce(note.reason, reason) AS failure",
        "if(note IS NULL AND reason IS NULL, count, 0) AS n_written",
    )
    # Within a stage, an error takes precedence over a "no cells" result.
    sort_key = f"struct(array_position(array{STAGES}, stage), failure = '{NO_CELLS_REASON}', stage, failure)"
    videos = counts.groupBy("video_path").agg(
        F.expr(f"min({sort_key}) FILTER (WHERE failure IS NOT NULL) AS first"),
        F.expr("max(note.n_frames) AS n_sampled"),
        F.expr("sum(n_written) AS n_written"),
        F.expr("min(note.logged_at) AS began_at"),
        F.expr("max(note.logged_at) AS ended_at"),
        F.expr("min(note.device) AS device"),
    )
    return videos.selectExpr(
        "*", "coalesce(first.stage, 'done') AS outcome", "first.failure AS reason"
    ).selectExpr(
        "*",
        "if(outcome IN ('read', 'probe', 'decode'), NULL, n_sampled) AS n_frames",
        f"if({IS_TERMINAL}, n_written, 0) AS n_rows",
    )


def build_audit_entries(
    outcomes: DataFrame, n_found: int | None, retrying: bool = False
) -> DataFrame:
    """Route each outcome to the ledger, the run log and, if it failed, the quarantine table.

    Rows whose path or position violates the schema are logged as an insert error. The attempt still
    counts as finished, since re-encoding would produce the same rejections. An invalid vector fails
    the attempt. When ``retrying``, quarantining encoder failures is left to the retry queue.
    """
    is_final = f"NOT {ENCODER_FAILED}" if retrying else "true"
    log_table = f"'{RUN_EVENTS.name}'"
    stack_expr = f"""stack(7,
        true, '{LEDGER.name}', NULL, NULL, NULL, NULL,
        outcome <> 'done' AND {is_final}, '{QUARANTINED_VIDEOS.name}', NULL, NULL, NULL, NULL,
        true, {log_table}, 'start', began_at, NULL, NULL,
        n_frames IS NOT NULL, {log_table}, 'loaded', began_at, try_cast(n_frames AS INT), NULL,
        outcome = 'write', {log_table}, 'insert_error', ended_at, NULL, reason,
        outcome NOT IN ('done', 'write'), {log_table}, 'error', ended_at, NULL, reason,
        true, {log_table}, 'finish', ended_at, NULL, NULL
    ) AS (applies, {ROUTE_COLUMN}, event_kind, logged_at, n_items, detail)"""
    entries = outcomes.selectExpr(
        "*", "outcome AS stage", "1 AS n_tries", stack_expr
    ).where("applies")
    if n_found is None:
        return entries
    found_event = outcomes.sparkSession.sql(
        f"""SELECT {log_table} AS {ROUTE_COLUMN}, 'found' AS event_kind, current_timestamp() AS logged_at,
            try_cast({n_found:d} AS INT) AS n_items"""
    )
    return entries.unionByName(found_event, allowMissingColumns=True)


def store_attempts(database: Database, events: DataFrame) -> DataFrame:
    """Rebuild the attempts table from a full run log and return it."""
    with database.transaction() as transaction:
        transaction.create(ATTEMPT_LEDGER)
        transaction.overwrite(ATTEMPT_LEDGER.name, attempts(events))
    return database.read(ATTEMPT_LEDGER.name)
