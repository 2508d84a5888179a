"""Commit each micro-batch of a stream to a database exactly once."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framevec.session import settings, ship_package, shuffle_width
from framevec.sinks.database import Database, MicroBatchId, Transaction

BATCHES_PER_MERGE = 100

# Without a watermark, state grows with every new key, so store it in RocksDB instead of the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger."""
    options = {"rowsPerBatch": 1, "numPartitions": 1, "advanceMillisPerBatch": 0}
    return spark.readStream.format("rate-micro-batch").options(**options).load()


def is_compaction_due(batch_id: int) -> bool:
    return (batch_id + 1) % BATCHES_PER_MERGE == 0


def compact_all_tables(transaction: Transaction) -> None:
    for table in transaction.table_names:
        transaction.merge_small_files(table)


def run_stream(
    stream: DataFrame,
    database: Database,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    *,
    output_mode: str = "append",
    every: str | None = None,
    after_batch: Callable[[], object] = lambda: None,
    beside_batch: Callable[[], AbstractContextManager] = nullcontext,
    keep_ticking: bool = False,
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch of ``stream`` within a transaction.

    By default, this processes all available data and blocks until done. If ``every`` is set to a
    trigger interval, such as ``"1 minute"``, it returns a running query. Progress is checkpointed
    in the database under ``name``, and a restart resumes from there. Each commit records its batch
    ID, so replaying a batch after a crash is idempotent.

    ``after_batch`` runs after a batch is committed, and again if it is replayed. With
    ``keep_ticking`` it runs on every trigger, even without new data. ``beside_batch`` returns a
    context manager that wraps each batch's transaction.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        batch_key = MicroBatchId(name, batch_id)
        if database.snapshot().has_batch(batch_key):
            # A replayed batch must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()
        elif not (keep_ticking and every and batch.isEmpty()):
            with beside_batch(), database.transaction(batch_key) as transaction:
                apply_batch(transaction, batch)
                if is_compaction_due(batch_id):
                    compact_all_tables(transaction)
        after_batch()

    spark = stream.sparkSession
    ship_package(spark)
    if keep_ticking:
        # Spark only starts a batch on new offsets. This source always advances but adds no rows.
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in stream.schema
        )
        stream = stream.union(
            create_trigger_stream(spark).where("value < 0").select(*null_columns)
        )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{database.path}/streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(commit_batch)
    )
    defaults = _STATE_STORE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(shuffle_width(spark))
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with settings(spark, missing_conf):
        query = writer.start()
    if not every:
        query.awaitTermination()
    return query
