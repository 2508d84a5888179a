"""Distributed recursive file listing.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore, and
they hold the entire listing on the driver. Ingestion must account for every video, and an archive
can contain hundreds of millions of files, so the listing runs as a separate Spark job.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import nullcontext, suppress
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framevec.batches import TIMESTAMP_TYPE, Batches, map_batches
from framevec.errors import ConfigError
from framevec.functions.paths import VIDEO_SUFFIXES, matching_suffix
from framevec.session import cut_and_measure, cut_lineage, task_slots

FOLDERS_PER_TASK = 20_000
FILES_PER_TASK = 100_000

_ENTRIES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": TIMESTAMP_TYPE,
    }
)


def open_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or URL to a ``(filesystem, path)`` pair, without URL-decoding it."""
    location = normalize_location(location)
    if os.path.isabs(location):
        return fs.LocalFileSystem(), location
    scheme, _, rest = location.partition("://")
    authority, _, path = rest.partition("/")
    filesystem, base = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, f"{base.rstrip('/')}/{path}"


def normalize_location(location: str) -> str:
    """Return the canonical form of a location: an absolute path if local, otherwise its URL."""
    scheme, has_scheme, _ = location.partition("://")
    if has_scheme and scheme != "file":
        return location.rstrip("/")
    return os.path.abspath(location.removeprefix("file:"))


def iter_folder_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[dict]:
    """Yield a folder's entries. Local folders are scanned lazily, without reading file metadata."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with suppress(FileNotFoundError), os.scandir(folder) as entries:
            for entry in entries:
                yield {
                    "path": entry.path,
                    "is_folder": entry.is_dir(follow_symlinks=False),
                }
        return
    for info in filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        metadata = {"size_bytes": info.size, "modified_at": info.mtime}
        yield {"path": info.path, "is_folder": not info.is_file, **metadata}


def _walk(
    root: str, start_paths: list[str], budget: int, skip_unreadable: bool
) -> Iterator[dict]:
    """Traverse ``start_paths`` breadth-first, visiting at most ``budget`` additional folders.

    Yields the files found, followed by any unvisited folders.
    """
    filesystem, base = open_file_system(root)
    base = base.rstrip("/")
    queue = deque(start_paths)
    for _ in range(len(start_paths) + budget):
        if not queue:
            break
        with suppress(PermissionError) if skip_unreadable else nullcontext():
            for entry in iter_folder_entries(filesystem, f"{base}/{queue.popleft()}"):
                entry["path"] = entry["path"][len(base) + 1 :]
                if entry["is_folder"]:
                    queue.append(entry["path"])
                else:
                    yield entry
    for path in queue:
        yield {"path": path, "is_folder": True}


def _stat_files(root: str, names: Batches) -> Batches:
    """Add each file's size and modification time, dropping paths that are not files."""
    filesystem, base = open_file_system(root)
    for paths in (batch["path"].to_pylist() for batch in names):
        path_infos = zip(
            paths, filesystem.get_file_info([f"{base}/{path}" for path in paths])
        )
        files = [
            {"path": path, "size_bytes": info.size, "modified_at": info.mtime}
            for path, info in path_infos
            if info.is_file
        ]
        yield pa.RecordBatch.from_pylist(files, _ENTRIES_SCHEMA)


def _list_folders(
    root: str, budget: int, skip_unreadable: bool, folders: Batches
) -> Batches:
    for batch in folders:
        entries = _walk(root, batch["path"].to_pylist(), budget, skip_unreadable)
        yield from (
            pa.RecordBatch.from_pylist(chunk, _ENTRIES_SCHEMA)
            for chunk in batched(entries, 10_000)
        )


def list_files(
    spark: SparkSession, root: str, skip_unreadable: bool = False
) -> DataFrame:
    """List all files under ``root`` without reading them. Symlinks to folders are not followed.

    Returns ``video_path`` (relative to the root), ``location`` (full path or URL), ``size_bytes``
    and ``modified_at``. Each task lists a bounded number of folders and returns the rest, which are
    repartitioned for the next round, so a skewed tree is still listed in parallel. Locally mounted
    file systems need one stat call per file, so those calls are distributed across tasks too.
    A permission error on a folder fails the listing unless ``skip_unreadable`` is set.
    """
    filesystem, base = open_file_system(root)
    if filesystem.get_file_info(base).type != fs.FileType.Directory:
        raise ConfigError(f"the input folder {root!r} does not exist")
    root = normalize_location(root)
    n_slots = task_slots(spark)
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    budget = min(4 * n_slots, FOLDERS_PER_TASK)
    file_dfs = []
    n_files = 0
    while True:
        entries, counts = cut_and_measure(
            map_batches(
                folders,
                partial(_list_folders, root, budget, skip_unreadable),
                _ENTRIES_SCHEMA,
            ),
            n_folders=F.count_if("is_folder"),
            n_files=F.count_if(~F.col("is_folder")),
        )
        file_dfs.append(entries.where("NOT is_folder"))
        n_files += counts["n_files"]
        if not counts["n_folders"]:
            break
        n_tasks = max(
            min(n_slots, counts["n_folders"]), counts["n_folders"] // FOLDERS_PER_TASK
        )
        folders = entries.where("is_folder").select("path").repartition(n_tasks, "path")
        budget = FOLDERS_PER_TASK
    files = reduce(DataFrame.union, file_dfs)
    if isinstance(filesystem, fs.LocalFileSystem):
        paths = files.select("path").repartition(
            max(n_slots, n_files // FILES_PER_TASK), "path"
        )
        files = cut_lineage(
            map_batches(paths, partial(_stat_files, root), _ENTRIES_SCHEMA)
        )
    return files.select(
        F.col("path").alias("video_path"),
        F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("location"),
        "size_bytes",
        "modified_at",
    )


def scan_videos(
    spark: SparkSession,
    root: str,
    suffixes: Sequence[str] = VIDEO_SUFFIXES,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Build a folder's manifest: :func:`list_files` filtered to files with a matching ``suffix``."""
    suffix = matching_suffix("video_path", suffixes)
    files = list_files(spark, root, skip_unreadable)
    return files.withColumn("suffix", suffix).where("suffix IS NOT NULL")
