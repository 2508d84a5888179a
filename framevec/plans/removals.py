"""Purge videos removed from the input folder, allowing them to be re-ingested if they reappear.

The run log still shows a purged video as finished. Each purge therefore writes a tombstone with the
latest run ID, which invalidates the video's attempts up to and including that run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.plans.ledger import get_latest_run_id
from framevec.schema import Table
from framevec.session import cut_and_measure
from framevec.sinks.database import Snapshot, Transaction

PURGED_VIDEOS = Table(
    "purged_videos",
    "collection STRING, video_path STRING, purged_after STRING, purged_at TIMESTAMP",
)


@dataclass(frozen=True)
class RemovalPolicy:
    """Whether continuous ingestion may ``purge``, and the maximum fraction of videos to delete.

    ``max_share`` prevents mass deletion when the folder appears empty because it is not mounted.
    """

    purge: bool = False
    max_share: float = 0.25

    def __post_init__(self):
        if not isinstance(self.purge, bool) or not 0 <= self.max_share <= 1:
            raise ConfigError(
                f"purge is true or false, and max_share lies from 0 to 1: {self}"
            )

    def check(self, n_gone: int, n_known: int) -> None:
        if n_gone > self.max_share * n_known:
            raise ConfigError(
                f"{n_gone} of {n_known} videos are gone, and none was purged; if the folder is "
                f"complete, raise removals.max_share above {self.max_share}"
            )


def find_missing_videos(
    snapshot: Snapshot,
    collections: Sequence[str],
    files: DataFrame,
    policy: RemovalPolicy,
) -> DataFrame:
    """Return stored video paths missing from ``files``; raise if they exceed the ``policy`` limit."""
    stored_paths = reduce(
        DataFrame.union,
        (snapshot.read(name).select("video_path") for name in collections),
    )
    present_paths = files.select("video_path", F.lit(True).alias("is_present"))
    flagged, counts = cut_and_measure(
        stored_paths.distinct().join(present_paths.hint("merge"), "video_path", "left"),
        n_gone=F.count_if(F.isnull("is_present")),
        n_known=F.count(F.lit(1)),
    )
    policy.check(**counts)
    return flagged.where("is_present IS NULL").select("video_path")


def purge_videos(
    transaction: Transaction, collections: Sequence[str], videos: DataFrame
) -> None:
    """Delete all rows for ``videos``, writing tombstones if the database has a run log."""
    videos = videos.select("video_path")
    if (run_id := get_latest_run_id(transaction)) is not None:
        tombstones = videos.select(
            F.explode(F.lit(list(collections))).alias("collection"),
            "video_path",
            F.lit(run_id).alias("purged_after"),
            F.current_timestamp().alias("purged_at"),
        )
        written = transaction.append(PURGED_VIDEOS, tombstones)
        videos = written.where(F.col("collection") == collections[0]).select(
            "video_path"
        )
    for name in collections:
        transaction.delete(name, videos)


def read_purges(snapshot: Snapshot, collections: Sequence[str]) -> DataFrame | None:
    """Return each ``video_path`` purged from ``collections`` with its ``purged_after`` run ID."""
    if not snapshot.has_table(PURGED_VIDEOS.name):
        return None
    purges = snapshot.read(PURGED_VIDEOS.name).where(
        F.col("collection").isin(list(collections))
    )
    return purges.select("video_path", "purged_after")
