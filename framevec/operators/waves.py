"""Split a large job into waves (batches committed one at a time), keeping total cost linear."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from framevec.files import SharedFolder, escape_glob
from framevec.session import new_scratch_path


def iter_waves(df: DataFrame, wave_number: Column, n_waves: int) -> Iterator[DataFrame]:
    """Yield one DataFrame per wave, in ``wave_number`` order. Empty waves may be skipped.

    Filtering per wave would rescan the whole input each time. Instead, the input is written to
    shared storage once, partitioned by wave, and each wave reads only its own partition.
    """
    if n_waves == 1:
        yield df
        return
    spark = df.sparkSession
    staging_dir = SharedFolder(spark, new_scratch_path(spark, "waves"))
    with_wave = df.withColumn("_wave", wave_number).hint("rebalance", "_wave")
    with_wave.write.parquet(staging_dir.path, partitionBy="_wave", compression="zstd")
    for partition_dir in filter(
        staging_dir.exists, (f"_wave={wave}" for wave in range(n_waves))
    ):
        yield spark.read.schema(df.schema).parquet(
            escape_glob(f"{staging_dir.path}/{partition_dir}")
        )
