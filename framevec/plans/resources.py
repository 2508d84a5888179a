"""Use stage-level scheduling to request GPUs for the encoding stage only."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.resource import (
    ResourceProfile,
    ResourceProfileBuilder,
    TaskResourceRequests,
)
from pyspark.sql import SparkSession

from framevec.errors import ConfigError
from framevec.session import is_local


def executors_have_gpus(spark: SparkSession) -> bool:
    amount = spark.sparkContext.getConf().get("spark.executor.resource.gpu.amount", "0")
    return not is_local(spark) and float(amount) > 0


def encoder_profile(
    spark: SparkSession, tasks_per_gpu: int | None
) -> ResourceProfile | None:
    """Return a resource profile that limits each GPU to ``tasks_per_gpu`` concurrent encoder tasks.

    Listing, probing, bookkeeping and exports still use all cores. Returns None if no limit is
    given or Spark has no GPUs to allocate, as in a local session.
    """
    if tasks_per_gpu is not None and (
        type(tasks_per_gpu) is not int or tasks_per_gpu < 1
    ):
        raise ConfigError(
            f"threads_per_gpu must be a positive integer, not {tasks_per_gpu!r}"
        )
    if tasks_per_gpu is None or not executors_have_gpus(spark):
        return None
    return _get_shared_gpu_profile(spark.sparkContext, tasks_per_gpu)


@lru_cache(maxsize=8)
def _get_shared_gpu_profile(context: SparkContext, n_tasks: int) -> ResourceProfile:
    """Return a GPU profile, cached per context because Spark retains every profile built."""
    cpus = int(context.getConf().get("spark.task.cpus", "1"))
    task_requests = TaskResourceRequests().cpus(cpus).resource("gpu", 1 / n_tasks)
    return ResourceProfileBuilder().require(task_requests).build
