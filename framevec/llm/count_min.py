"""A distributed count-min sketch that scales with the corpus and is never collected on one node.

The sketch (Cormode and Muthukrishnan, 2005) is sharded by hash range, so all counters for a hash
are in the same shard. Each text block builds a local sketch. Since that is almost all zeros, it is
shuffled in sparse form: a 32-bit address, which determines the counter in each row, and a count.
One task per shard merges the local sketches and returns to each block the estimates for its hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from framevec.batches import to_binary
from framevec.llm.blocks import DocumentBlocks
from framevec.llm.words import rehash
from framevec.session import shuffle_width

HASHES_PER_SHARD = 2_000_000
# With three rows and four counters per hash, about 1% of unique hashes are reported as duplicates.
DEPTH = 3
COUNTERS_PER_HASH = 4


def message_schema(*payload_cols: str) -> pa.Schema:
    """Return the schema of a message between a block and a shard, with arrays as binary columns."""
    routing_fields = {"block": pa.int64(), "shard": pa.int32()}
    return pa.schema(routing_fields | dict.fromkeys(payload_cols, pa.binary()))


RESPONSE_SCHEMA = message_schema("answer")


def read_payloads(messages: pa.Table, payload_col: str, dtype: type) -> np.ndarray:
    """Concatenate one payload column of all ``messages`` into a single array."""
    return np.frombuffer(
        b"".join(payload.as_buffer() for payload in messages[payload_col]), dtype
    )


def build_responses(messages: pa.Table, values: np.ndarray, like: str) -> pa.Table:
    """Split ``values`` into one response per message, with one value per byte of its ``like`` payload."""
    payloads = to_binary(
        values.astype(np.uint8), pc.binary_length(messages[like]).to_numpy()
    )
    return pa.table(
        [messages["block"], messages["shard"], payloads], schema=RESPONSE_SCHEMA
    )


def apply_per_shard(
    messages_df: DataFrame, handler: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Group messages by shard and apply ``handler`` to each group to produce the responses."""

    def process_shard(messages: pa.Table) -> pa.Table:
        return handler(messages)

    # Shards are few and equal in size, so round-robin assignment balances better than hash partitioning.
    sharded_df = messages_df.repartitionById(
        shuffle_width(messages_df.sparkSession), "shard"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        process_shard, from_arrow_schema(RESPONSE_SCHEMA)
    )


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: ``n_shards`` shards, each with ``depth`` rows of ``width`` counters."""

    n_shards: int
    width: int
    depth: int = DEPTH

    @classmethod
    def sized_for(cls, n_hashes: int, min_shards: int) -> CountMinSketch:
        n_shards = max(min_shards, -(-n_hashes // HASHES_PER_SHARD))
        return cls(n_shards, COUNTERS_PER_HASH * (n_hashes // n_shards + 1))

    def estimate(
        self,
        blocks: DocumentBlocks,
        count_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Estimate the global frequency of each block's hashes, for ``DocumentBlocks.revisit``.

        ``count_fn`` returns a block's distinct hashes in ascending order and their counts, so a hot
        hash adds only one entry per block to its shard. The result for each hash is its *level*,
        ``ceil(log2(estimate))``. A hash has the same level in every block, and level 0 guarantees
        that it occurs only once. Per-block counts are capped at 255.
        """
        sketches_df = blocks.visit(
            partial(self._sketch, count_fn), message_schema("addresses", "counts")
        )
        return apply_per_shard(sketches_df, self._merge)

    def letters(
        self, block_id: int, hashes: np.ndarray, **payloads: np.ndarray
    ) -> pa.Table:
        """Split payload arrays aligned with the sorted ``hashes`` into one message per shard."""
        shards, sizes = np.unique(
            _hash_to_bucket(hashes, self.n_shards), return_counts=True
        )
        payload_arrays = [
            to_binary(values, sizes * values.itemsize) for values in payloads.values()
        ]
        columns = [np.full(len(shards), block_id), shards, *payload_arrays]
        return pa.table(columns, schema=message_schema(*payloads))

    def _sketch(
        self, count_fn: Callable, block_id: int, documents: pa.RecordBatch
    ) -> pa.Table:
        hashes, counts = count_fn(documents)
        counts = np.minimum(counts, 255).astype(np.uint8)
        return self.letters(
            block_id, hashes, addresses=hashes.astype(np.uint32), counts=counts
        )

    def _merge(self, sketches: pa.Table) -> pa.Table:
        addresses = read_payloads(sketches, "addresses", np.uint32)
        counts = read_payloads(sketches, "counts", np.uint8).astype(np.float32)
        # float32 counters are exact up to 2**24 regardless of summation order, and never wrap around.
        estimates = np.full(len(counts), 1 << 24, np.float32)
        for row in range(self.depth):
            buckets = _hash_to_bucket(rehash(addresses, row), self.width)
            np.minimum(estimates, self._add_up(buckets, counts)[buckets], out=estimates)
        return build_responses(sketches, np.ceil(np.log2(estimates)), like="counts")

    def _add_up(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        counters = np.zeros(self.width, counts.dtype)
        np.add.at(counters, buckets, counts)
        return counters


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(n_buckets)``, preserving their order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
