"""Bin-pack frames of mixed sizes into encoder forward passes, given a cell budget per pass."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.batches import Batches, group_indices_by_label, map_batches
from framevec.encoders.base import PackingEncoder
from framevec.functions.geometry import is_valid_frame
from framevec.session import shuffle_width, task_slots

# Only a task's last pass can be underfilled, so aim for at least this many passes per task.
PASSES_PER_TASK = 20
# Keep some parallelism for small inputs, even at the cost of underfilled passes.
MIN_TASKS = 8

_CELL_COUNT_SCHEMA = pa.schema({"n_cells": pa.int64()})


def first_fit_decreasing(sizes: np.ndarray, budget: int) -> Iterator[np.ndarray]:
    """Fill each bin in turn with the largest items that still fit, and yield the item indices.

    An item larger than ``budget`` gets its own bin. Only the last bin can have room for later items.
    """
    pending = group_indices_by_label(sizes)
    unique_sizes = [int(sizes[indices[0]]) for indices in pending]
    while unique_sizes:
        capacity = max(budget, unique_sizes[-1])
        selected = []
        while (size_idx := bisect_right(unique_sizes, capacity) - 1) >= 0:
            selected.append(pending[size_idx][: capacity // unique_sizes[size_idx]])
            capacity -= len(selected[-1]) * unique_sizes[size_idx]
            pending[size_idx] = pending[size_idx][len(selected[-1]) :]
            if not len(pending[size_idx]):
                del pending[size_idx], unique_sizes[size_idx]
        yield np.concatenate(selected)


class FramePacker:
    """Pack a task's frames incrementally, buffering the last pass for the next batch to fill."""

    def __init__(self, grid_size: Callable[[int, int], tuple[int, int]], budget: int):
        self._grid_size = cache(grid_size)
        self._budget = budget
        self._open: list[pa.RecordBatch] = []
        self._n_passes = 0

    def grids(self, frames: pa.RecordBatch) -> np.ndarray:
        """Return the grid shape (rows, columns) of each frame."""
        dimensions = frames["height"].to_pylist(), frames["width"].to_pylist()
        return np.array(list(map(self._grid_size, *dimensions)), np.int64).reshape(
            -1, 2
        )

    def add(self, frames: pa.RecordBatch) -> Batches:
        """Add frames with non-empty grids and return the passes that are full."""
        frames = pa.concat_batches([*self._open, frames])
        passes = list(
            first_fit_decreasing(self.grids(frames).prod(axis=1), self._budget)
        )
        self._open = [frames.take(indices) for indices in passes[-1:]]
        return map(frames.take, passes[:-1])

    def rest(self) -> Batches:
        return iter(self._open)

    def new_pass_id(self) -> str:
        """Return a pass ID that is unique within the job.

        Retries cannot cause collisions, since Spark keeps the output of one attempt per partition.
        """
        self._n_passes += 1
        return f"{TaskContext.get().partitionId()}-{self._n_passes}"


def estimate_packing_tasks(
    frames: DataFrame, encoder: PackingEncoder, budget: int
) -> int:
    """Estimate how many tasks the frames can supply with full passes, without shuffling pixels."""
    spark = frames.sparkSession
    sizes = frames.where(is_valid_frame()).groupBy("height", "width").count()
    cell_counts = map_batches(
        sizes, partial(_count_cells, encoder, budget), _CELL_COUNT_SCHEMA
    )
    n_passes = cell_counts.agg(F.zeroifnull(F.sum("n_cells"))).first()[0] // budget
    min_tasks = min(MIN_TASKS, task_slots(spark))
    return max(min_tasks, min(n_passes // PASSES_PER_TASK, shuffle_width(spark)))


def _count_cells(encoder: PackingEncoder, budget: int, sizes: Batches) -> Batches:
    """Yield the total cell count per frame size, counting an oversized frame as one full budget."""
    encoder.load()
    for batch in sizes:
        n_cells = (
            FramePacker(encoder.grid_size, budget)
            .grids(batch)
            .prod(axis=1)
            .clip(max=budget)
        )
        yield pa.record_batch(
            [n_cells * batch["count"].to_numpy()], schema=_CELL_COUNT_SCHEMA
        )
