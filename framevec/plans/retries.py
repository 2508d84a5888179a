"""Retry queue for videos that failed to encode, persisted in a table to survive restarts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from time import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.operators.skew import LookupTable
from framevec.operators.versions import latest_per_key
from framevec.operators.waves import iter_waves
from framevec.plans.ledger import ENCODER_FAILED, QUARANTINED_VIDEOS
from framevec.schema import Table
from framevec.sinks.database import ROUTE_COLUMN, Snapshot, Transaction
from framevec.sinks.layout import hash_range_index

# Videos from a folder are queued by ``location``. Videos from a table or stream are not
# redelivered, so their content is stored in the queue.
_VIDEO_COLUMNS = {
    "size_bytes": "BIGINT",
    "modified_at": "TIMESTAMP",
    "location": "STRING",
    "file_bytes": "BINARY",
    "n_tries": "INT",
}


@dataclass(frozen=True)
class RetryPolicy:
    """Up to ``max_tries`` attempts per video, with exponential backoff by a factor of ``growth``."""

    max_tries: int = 3
    pause_seconds: float = 5.0
    growth: float = 4.0

    def __post_init__(self):
        if self.max_tries < 1 or self.pause_seconds < 0 or self.growth < 1:
            raise ConfigError(
                f"a video needs one try at least, and pauses cannot shrink: {self}"
            )

    def pause_after(self, n_tries: Column) -> Column:
        return self.pause_seconds * F.pow(F.lit(float(self.growth)), n_tries - 1)


class RetryQueue:
    """The retry queue of one phase, updated in the same commit that records the attempts."""

    def __init__(self, phase: int, policy: RetryPolicy):
        self.policy = policy
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in _VIDEO_COLUMNS.items()
        )
        self.table = Table(
            f"retry_queue_{phase}",
            f"video_path STRING, {columns_ddl}, due_at TIMESTAMP, reason STRING",
        )
        self._memo = f"{self.table.name}-due"

    def next_due(self, snapshot: Snapshot) -> float | None:
        """Return the earliest retry time in epoch seconds, or None if the queue is empty."""
        return snapshot.memos.get(self._memo)

    def due_waves(self, snapshot: Snapshot, wave_bytes: int) -> Iterator[DataFrame]:
        """Yield the videos due for retry, with ``n_tries``, in waves of about ``wave_bytes``."""
        now = time()
        if (self.next_due(snapshot) or math.inf) > now:
            return
        due_videos = snapshot.read(self.table.name).where(
            F.col("due_at").cast("double") <= now
        )
        byte_totals = due_videos.groupBy(F.isnull("location")).agg(
            F.zeroifnull(F.sum("size_bytes"))
        )
        for has_content, n_bytes in byte_totals.collect():
            unused_column = "location" if has_content else "file_bytes"
            videos = due_videos.where(F.isnull("location") == has_content).drop(
                unused_column, "due_at", "reason"
            )
            n_waves = max(1, math.ceil(n_bytes / wave_bytes))
            yield from iter_waves(videos, hash_range_index(n_waves), n_waves)

    def release(self, transaction: Transaction, attempted_videos: DataFrame) -> None:
        """Remove ``attempted_videos`` from the queue, if present."""
        if self.next_due(transaction) is not None:
            transaction.delete(self.table.name, attempted_videos.select("video_path"))
            self._note_next_due(transaction)

    def defer(
        self, transaction: Transaction, videos: DataFrame, outcomes: DataFrame
    ) -> None:
        """Enqueue ``videos`` that failed to encode, quarantining those that reached ``max_tries``."""
        failures = outcomes.where(ENCODER_FAILED).select(
            "run_id", "phase", "video_path", "reason"
        )
        missing_columns = {
            name: F.lit(None).cast(_VIDEO_COLUMNS[name])
            for name in _VIDEO_COLUMNS
            if name not in videos.columns
        }
        aligned_videos = videos.withColumns(missing_columns).select(
            "video_path", *_VIDEO_COLUMNS
        )
        failed_videos = LookupTable(failures, ["video_path"]).join(aligned_videos)
        latest_failures = latest_per_key(
            failed_videos, ["video_path"], ["modified_at", "size_bytes"]
        ).withColumn("n_tries", F.zeroifnull("n_tries") + 1)
        can_retry = F.col("n_tries") < self.policy.max_tries
        routing_columns = {
            ROUTE_COLUMN: F.when(can_retry, self.table.name).otherwise(
                QUARANTINED_VIDEOS.name
            ),
            "due_at": F.timestamp_seconds(
                time() + self.policy.pause_after(F.col("n_tries"))
            ),
            "stage": F.lit("encode"),
        }
        transaction.append_routed(
            [self.table, QUARANTINED_VIDEOS],
            latest_failures.withColumns(routing_columns),
        )
        self._note_next_due(transaction)

    def _note_next_due(self, transaction: Transaction) -> None:
        """Cache the earliest retry time so a stream can poll the queue without a Spark job."""
        due_times = transaction.read(self.table.name).select(
            F.col("due_at").cast("double")
        )
        earliest = due_times.orderBy("due_at").first()
        transaction.memos[self._memo] = earliest[0] if earliest else None
