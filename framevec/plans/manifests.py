"""Track a folder's contents in a manifest so recurring jobs can process changes incrementally.

Every file must still be listed, since a file can change without its folder changing. The listing
is compared with the saved manifest using one digest per folder, and files are compared individually
only in folders whose digests differ. Only the changes are written.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.functions.paths import VIDEO_SUFFIXES
from framevec.operators.digests import (
    MISSING,
    SURPLUS,
    union_expected_and_actual,
    unequal_groups,
    find_mismatched_keys,
)
from framevec.schema import Table
from framevec.session import cut_and_measure
from framevec.sinks.database import Database
from framevec.sources.folder import normalize_location, scan_videos


class ManifestDiff(NamedTuple):
    """Differences between a folder's current listing and its saved manifest.

    ``rows`` has one row per differing video: ``count`` in total, of which ``n_removed`` were
    removed. ``change`` is ``added``, ``removed``, or ``changed`` (in size or modification time).
    ``old_bytes`` is null for added videos; ``location``, ``size_bytes`` and ``modified_at`` are
    null for removed videos. ``listing`` contains all videos currently in the folder.
    """

    rows: DataFrame
    count: int
    n_removed: int
    listing: DataFrame


def manifest_table(name: str = "folder_manifest") -> Table:
    return Table(
        name,
        "video_path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
        by_video=True,
    )


@contextmanager
def rescan(
    database: Database,
    root: str,
    manifest: Table = manifest_table(),
    suffixes: Sequence[str] = VIDEO_SUFFIXES,
    skip_unreadable: bool = False,
    listed: DataFrame | None = None,
) -> Iterator[ManifestDiff]:
    """Yield the changes in a folder since its last scan, without reading file contents.

    The ``manifest`` is updated in one commit after the ``with`` block exits without an error, so
    the same changes are reported again after an interruption. If no manifest exists, every video
    is reported as added. A manifest is tied to one folder; using it for another raises an error.
    With ``skip_unreadable``, videos in unreadable folders count as removed. To share one scan
    across several manifests, pass it as ``listed``.
    """
    metadata_key = f"{manifest.name}-root"
    location = normalize_location(root)
    if database.snapshot().memos.get(metadata_key, location) != location:
        raise ConfigError(f"{manifest.name!r} is the manifest of another folder")
    if listed is None:
        listed = scan_videos(database.spark, root, suffixes, skip_unreadable)
    database.create(manifest)
    diff = compare_listings(database.read(manifest.name), listed)
    rows, metrics = cut_and_measure(
        diff,
        n_changes=F.count("change"),
        n_removed=F.expr("count_if(change = 'removed')"),
    )
    yield ManifestDiff(rows, metrics["n_changes"], metrics["n_removed"], listed)
    if metrics["n_changes"]:
        with database.transaction() as transaction:
            transaction.memos[metadata_key] = location
            transaction.delete(
                manifest.name, rows.where("change <> 'added'").select("video_path")
            )
            transaction.append(manifest, rows.where("change <> 'removed'"))


def compare_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the :class:`ManifestDiff` rows for two listings, each with one row per path."""
    hashes = {
        "folder": F.xxhash64(F.regexp_extract("video_path", "(?s)^(.*)/", 1)),
        "digest": F.xxhash64("video_path", "size_bytes", "modified_at"),
    }
    combined = union_expected_and_actual(new, old).withColumns(hashes)
    candidates = unequal_groups(combined, "folder").prefilter(combined)

    def get_new_value(name: str) -> Column:
        return F.max(F.when(F.col("is_wanted"), F.col(name))).alias(name)

    old_bytes = F.expr("max(size_bytes) FILTER (WHERE NOT is_wanted) AS old_bytes")
    agg_exprs = old_bytes, *map(
        get_new_value, ("location", "size_bytes", "modified_at")
    )
    change = F.expr(
        f"decode(fault, '{MISSING}', 'added', '{SURPLUS}', 'removed', 'changed')"
    )
    return (
        find_mismatched_keys(candidates, "video_path", *agg_exprs)
        .withColumn("change", change)
        .drop("fault")
    )
