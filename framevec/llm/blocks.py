"""A corpus packed into compressed, checkpointed blocks for multi-pass operators.

An operator emits only hashes from each block and receives responses in the same order. This avoids
reshuffling the texts and shuffling a position with each hash.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from framevec.batches import Batches, map_batches
from framevec.llm.columns import document_key, sanitize_text
from framevec.llm.slices import release_memory, slice_texts
from framevec.llm.steps import CHECKPOINT_CONF
from framevec.operators.skew import spread
from framevec.session import cut_and_measure, settings

BLOCK_BYTES = 4 << 20

_BLOCK_SCHEMA = pa.schema({"content": pa.binary(), "n_words": pa.int64()})


class DocumentBlocks:
    """Documents in blocks of about ``block_bytes`` of text. A longer text gets its own block.

    Each block deserializes to a batch of ``key`` (see ``document_key``) and ``text``, sorted by
    key. ``n_words`` is an upper bound on the total word count.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        # Sorting also makes packing deterministic, so a retried task produces identical blocks.
        keyed_df = docs.select(
            document_key().alias("key"), sanitize_text().alias("text")
        )
        packed_df = map_batches(
            keyed_df.sortWithinPartitions("key"),
            partial(_pack, block_bytes),
            _BLOCK_SCHEMA,
        )
        partitioned_df = spread(
            packed_df.withColumn("block", F.monotonically_increasing_id()), "block"
        )
        # A checkpoint preserves its partitioning and sort order only when AQE is disabled.
        with settings(
            docs.sparkSession, CHECKPOINT_CONF | {"spark.sql.adaptive.enabled": "false"}
        ):
            self._table, metrics = cut_and_measure(
                partitioned_df.sortWithinPartitions("block"), n_words=F.sum("n_words")
            )
        self.n_words: int = metrics["n_words"] or 0

    def visit(
        self, func: Callable[[int, pa.RecordBatch], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        """Apply ``func(block_id, documents)`` to every block."""

        def process_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, content in zip(
                    batch["block"].to_pylist(), batch["content"]
                ):
                    yield from func(block_id, _deserialize_block(content)).to_batches()
            release_memory()

        return map_batches(self._table, process_blocks, schema)

    def revisit(
        self,
        responses_df: DataFrame,
        func: Callable[[int, pa.RecordBatch, np.ndarray], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Apply ``func(block_id, documents, response)`` to every block, shuffling only responses.

        ``responses_df`` has the columns ``block``, ``shard`` and ``answer``. Each block receives
        its ``answer`` bytes as one array, concatenated in shard order.
        """

        def process_block(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
            response = b"".join(response_table.sort_by("shard")["answer"].to_pylist())
            block_id = block_table["block"][0].as_py()
            documents = _deserialize_block(block_table["content"][0])
            result = func(block_id, documents, np.frombuffer(response, np.uint8))
            release_memory()
            return result

        cogrouped = self._table.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))


def _pack(block_bytes: int, batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        for row_slice in slice_texts(batch["text"], block_bytes):
            documents = batch[row_slice]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(documents)
            n_words = len(pc.ascii_split_whitespace(documents["text"]).flatten())
            yield pa.record_batch(
                [[sink.getvalue().to_pybytes()], [n_words]], schema=_BLOCK_SCHEMA
            )


def _deserialize_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_buffer(), options=options).read_next_batch()
