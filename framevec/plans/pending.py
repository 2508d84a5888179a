"""Determine which videos a run must encode and split them into batches (waves)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.operators.attempts import attempts
from framevec.operators.skew import LookupTable
from framevec.operators.waves import iter_waves
from framevec.session import cut_and_measure
from framevec.sinks.layout import hash_range_index
from framevec.sources.probe import has_file_bytes

# SQL predicate for skipping a video in each mode. Append and replace ignore previous attempts.
SKIP_CONDITION_BY_MODE = {
    "append": None,
    "replace": None,
    "resume": "is_finished",
    "refresh": "last_finished >= modified_at",
    "follow": "last_tried >= modified_at",
}
MODES = tuple(SKIP_CONDITION_BY_MODE)


def valid_since(
    previous_recipe: Mapping[str, Any] | None,
    recipe: Mapping[str, Any],
    mode: str,
    run_id: str,
) -> str:
    """Return the ID of the earliest run whose results are still valid for ``recipe``.

    ``previous_recipe`` is the recipe of the phase's last run, including its ``valid_since``. Adding
    a feature makes every video pending again. Any other change requires a mode that re-encodes
    everything, since it could mix incompatible vectors or confuse files that have the same name in
    different folders.
    """
    if mode not in MODES:
        raise ConfigError(f"unknown mode {mode!r}; choose from {list(MODES)}")
    if previous_recipe is None:
        return ""
    changed_keys = [
        key
        for key in recipe
        if key != "features" and recipe[key] != previous_recipe.get(key)
    ]
    if changed_keys and SKIP_CONDITION_BY_MODE[mode]:
        raise ConfigError(
            f"this phase has run with another {' and '.join(changed_keys)}; "
            "give it a new database, or run it in the mode replace or append"
        )
    if changed_keys or not set(recipe["features"]) <= set(previous_recipe["features"]):
        return run_id
    return previous_recipe["valid_since"]


class PendingVideos:
    """The videos that ``mode`` does not skip, computed once from a phase's ``events``.

    Only attempts from run ``since`` onward can cause a video to be skipped, and a later entry in
    ``purges`` invalidates them. ``n_tried`` counts the pending videos with any logged attempt, or
    all pending videos if the mode ignores the run log.
    """

    def __init__(
        self,
        videos: DataFrame,
        events: DataFrame,
        mode: str,
        since: str = "",
        purges: DataFrame | None = None,
    ):
        self._videos = videos
        metadata = videos.withColumn("file_hash", _file_hash(videos)).drop("file_bytes")
        flagged = metadata.withColumns(
            {"is_pending": F.lit(True), "was_tried": F.lit(True)}
        )
        if SKIP_CONDITION_BY_MODE[mode]:
            is_pending = F.expr(
                f"({SKIP_CONDITION_BY_MODE[mode]}) IS NOT TRUE AS is_pending"
            )
            with_history = _add_attempt_history(metadata, events, since, purges)
            flagged = with_history.select(*metadata.columns, is_pending, "was_tried")
        flagged, metrics = cut_and_measure(
            flagged,
            n_found=F.count(F.lit(1)),
            n_pending=F.count_if("is_pending"),
            n_tried=F.expr("count_if(is_pending AND was_tried)"),
            n_bytes=F.sum(F.expr("if(is_pending, double(size_bytes), 0)")),
            n_from_files=F.count("file_hash"),
        )
        self._pending = flagged.where("is_pending").drop("is_pending", "was_tried")
        self.tried_paths = flagged.where("is_pending AND was_tried").select(
            "video_path"
        )
        self._n_files = len(videos.inputFiles()) if metrics["n_from_files"] else 0
        self.n_found: int = metrics["n_found"]
        self.count: int = metrics["n_pending"]
        self.n_tried: int = metrics["n_tried"]
        self.n_bytes: float = metrics["n_bytes"] or 0.0

    def n_waves(self, wave_bytes: int) -> int:
        return max(1, min(self.count, math.ceil(self.n_bytes / wave_bytes)))

    @property
    def paths(self) -> DataFrame:
        return self._pending.select("video_path")

    def waves(self, n_waves: int) -> Iterator[DataFrame]:
        """Split the pending videos into similarly sized waves without a full scan per wave.

        A table with enough files is split by source file. Otherwise each wave covers a range of
        the hash used to partition stored rows.
        """
        if not self.count:
            return (self._videos.limit(0) for _ in range(n_waves))
        if not has_file_bytes(self._videos):
            return iter_waves(
                self._pending.drop("file_hash"), hash_range_index(n_waves), n_waves
            )
        if self._n_files < n_waves or n_waves == 1:
            return iter_waves(
                self._among(self._videos, self._pending),
                hash_range_index(n_waves),
                n_waves,
            )
        wave_index = F.pmod("file_hash", F.lit(n_waves))
        return map(self._in_files, iter_waves(self._pending, wave_index, n_waves))

    def _in_files(self, metadata: DataFrame) -> DataFrame:
        file_hashes = [
            file_hash
            for (file_hash,) in metadata.select("file_hash").distinct().collect()
        ]
        return self._among(
            self._videos.where(_file_hash(self._videos).isin(file_hashes)), metadata
        )

    def _among(self, df: DataFrame, metadata: DataFrame) -> DataFrame:
        if self.count == self.n_found:
            return df
        return LookupTable(metadata.select("video_path")).join(df, "left_semi")


def _add_attempt_history(
    metadata: DataFrame, events: DataFrame, since: str, purges: DataFrame | None
) -> DataFrame:
    """Add each video's attempt history, using a union and one aggregation to avoid joins."""
    attempt_rows = attempts(events).select("video_path", "run_id", "status", "began_at")
    video_rows = metadata.selectExpr(
        "video_path", "struct(*) AS listed", "string(NULL) AS purged_after"
    )
    combined = attempt_rows.unionByName(video_rows, allowMissingColumns=True)
    if purges is not None:
        combined = combined.unionByName(purges, allowMissingColumns=True)
    is_valid = F.col("run_id") >= since
    is_ok = is_valid & (F.col("status") == "ok")

    def has_attempt_since_purge(condition: Column) -> Column:
        last_run_id = F.max(F.when(condition, F.col("run_id")))
        return F.coalesce(last_run_id > F.max("purged_after"), last_run_id.isNotNull())

    def latest_start_time(condition: Column) -> Column:
        return F.when(
            has_attempt_since_purge(condition),
            F.max(F.when(condition, F.col("began_at"))),
        )

    history = combined.groupBy("video_path").agg(
        F.collect_list("listed").alias("listed"),
        (F.count("run_id") > 0).alias("was_tried"),
        has_attempt_since_purge(is_ok).alias("is_finished"),
        latest_start_time(is_ok).alias("last_finished"),
        latest_start_time(is_valid).alias("last_tried"),
    )
    return history.select(F.inline("listed"), *history.columns[2:])


def _file_hash(videos: DataFrame) -> Column:
    """Return a hash of each row's source file path for file pruning, or null if unavailable."""
    try:
        return F.xxhash64(videos.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return F.lit(None).cast("bigint")
