"""How whole texts are handed to Python: in slices of bounded size, as that memory cannot spill."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from framevec.llm.columns import sanitize_text, with_struct_fields
from framevec.session import ship_package

Arrays = Iterator[pa.Array]

SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch is buffered several times on its way, and the default size gains nothing for texts.
SMALL_BATCH_CONF = {_MAX_BATCH_BYTES_KEY: str(4 * SLICE_BYTES)}


def slice_by_size(
    sizes: np.ndarray, limit: int, max_items: int | None = None
) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to ``limit`` at most. A larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        fitting = (
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
            - start
        )
        stop = start + max(1, min(fitting, max_items or fitting))
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def release_memory() -> None:
    """Give freed memory back to the system. An idle worker would keep its peak from the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _cache_on_worker(annotate: Callable) -> Callable:
    return annotate


def annotate_texts(
    docs: DataFrame, annotate: Callable[[Arrays], Arrays], fields: pa.StructType
) -> DataFrame:
    """Add the ``fields`` that ``annotate`` finds for each text, without a shuffle.

    ``annotate`` runs once per task. It gets the task's texts in bounded slices and yields one
    struct array per slice. All other columns stay in the JVM. A worker keeps the last one that it
    ran, and uses it again in place of an equal one, so what it has built up can outlast a task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SMALL_BATCH_CONF[_MAX_BATCH_BYTES_KEY])

    def run(batches: Arrays) -> Arrays:
        slices = (
            texts[it] for texts in batches for it in slice_texts(texts, SLICE_BYTES)
        )
        yield from _cache_on_worker(annotate)(slices)
        release_memory()

    run.__name__ = getattr(annotate, "__name__", type(annotate).__name__)
    function = F.arrow_udf(run, from_arrow_type(fields))
    # Spark would evaluate a deterministic function once more for every filter on its result.
    return with_struct_fields(docs, function.asNondeterministic()(sanitize_text()))
