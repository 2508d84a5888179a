"""Column expressions for video paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Video file extensions, matched case-insensitively.
VIDEO_SUFFIXES = (".mp4", ".avi", ".mov", ".mkv")


def matching_suffix(
    path: Column | str, suffixes: Sequence[str] = VIDEO_SUFFIXES
) -> Column:
    """Return the first of ``suffixes`` that ``path`` ends with, lowercased, or null if none."""
    lower_path = F.lower(path)
    matches = [
        F.when(lower_path.endswith(suffix), suffix)
        for suffix in map(str.lower, suffixes)
    ]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def is_video(path: Column | str, suffixes: Sequence[str] = VIDEO_SUFFIXES) -> Column:
    return matching_suffix(path, suffixes).isNotNull()


def top_level_folder(path: Column | str) -> Column:
    """Return the text before the first slash, or an empty string for a file in the root."""
    return F.when(
        F.contains(path, F.lit("/")), F.substring_index(path, "/", 1)
    ).otherwise("")
