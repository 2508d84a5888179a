"""Notes: per-video status records emitted in the same DataFrame as the data rows.

Decoding and encoding are too expensive to run once for the data and again for the failures, so both
stages emit a ``note`` column, which is null on data rows. A note with a ``reason`` is a failure.
"""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from framevec.batches import TIMESTAMP_TYPE

NOTE_ARROW_TYPE = pa.struct(
    {
        "stage": pa.string(),
        "reason": pa.string(),
        "n_frames": pa.int64(),
        "device": pa.string(),
        "logged_at": TIMESTAMP_TYPE,
    }
)
NOTE_SQL_TYPE = from_arrow_type(NOTE_ARROW_TYPE).simpleString()


def new_note(
    stage: str,
    reason: str | None = None,
    n_frames: int | None = None,
    device: str | None = None,
) -> dict:
    """Build a timestamped note as a dict, for use inside an executor task."""
    return {
        "stage": stage,
        "reason": reason,
        "n_frames": n_frames,
        "device": device,
        "logged_at": time.time_ns() // 1000,
    }


def failure_note(stage: str, reason: str) -> Column:
    """Build a failure note as a struct column."""
    return F.struct(
        F.lit(stage).alias("stage"),
        F.lit(reason).alias("reason"),
        F.lit(None).cast("bigint").alias("n_frames"),
        F.lit(None).cast("string").alias("device"),
        F.current_timestamp().alias("logged_at"),
    )
