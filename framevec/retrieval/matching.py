"""Let vectors find their best matches among the members of a group, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from framevec.batches import to_matrix
from framevec.operators.skew import LookupTable, spread
from framevec.retrieval.search import cosine_similarity, normalize_rows

ROWS_PER_SHARD = 8192

_QUERIES_PER_MATMUL = 256


def find_top_k_members(members: DataFrame, askers: DataFrame, k: int) -> DataFrame:
    """Match each ``asker`` with each ``member`` of its ``group``. Both come with a ``vector``.

    Returns the ``asker``, ``member`` and cosine ``score`` of at least the ``k`` best members per
    asker and group.
    """
    return _match_all_blocks(
        _blocks(members, askers, ["member", "asker"]), ["asker"], k
    )


def find_nearest_member(members: DataFrame, askers: DataFrame) -> DataFrame:
    """Give each row of ``askers`` its one best ``member``, for groups with few members."""
    return _match_all_blocks(_blocks(members, askers, ["asker"]), askers.columns, 1)


def _match_all_blocks(blocks: DataFrame, kept: list[str], k: int) -> DataFrame:
    keys = ["group", *(name for name in blocks.columns if name.endswith("_shard"))]
    result = blocks.select(
        *kept, "member", F.lit(None).cast("double").alias("score")
    ).schema
    schema = to_arrow_schema(result)

    def match(block: pa.Table) -> pa.Table:
        return _match_block(block, kept, k).cast(schema)

    return spread(blocks, *keys).groupBy(keys).applyInArrow(match, result)


def _match_block(block: pa.Table, kept: list[str], k: int) -> pa.Table:
    members = block.filter(block["is_member"])
    askers = block.filter(pc.invert(block["is_member"]))
    k = min(k, len(members))
    best = np.empty((len(askers), k), np.int64)
    scores = np.empty((len(askers), k))
    member_vectors = to_matrix(members["vector"])
    asker_vectors = to_matrix(askers["vector"])
    member_units = normalize_rows(member_vectors)
    for start in range(0, len(askers) if k else 0, _QUERIES_PER_MATMUL):
        some = slice(start, start + _QUERIES_PER_MATMUL)
        best[some] = np.argpartition(asker_vectors[some] @ member_units.T, -k, axis=1)[
            :, -k:
        ]
        for rank in range(k):
            scores[some, rank] = cosine_similarity(
                asker_vectors[some], member_vectors[best[some, rank]]
            )
    matches = askers.select(kept).take(np.repeat(np.arange(len(askers)), k))
    matches = matches.append_column("member", members["member"].take(best.ravel()))
    return matches.append_column("score", pa.array(scores.ravel()))


def _blocks(members: DataFrame, askers: DataFrame, split: list[str]) -> DataFrame:
    """Cut the ``split`` sides of each group into shards. Every asker meets every member once."""
    rows = members.withColumn("is_member", F.lit(True)).unionByName(
        askers.withColumn("is_member", F.lit(False)), allowMissingColumns=True
    )
    sides = {"member": F.col("is_member"), "asker": ~F.col("is_member")}
    counts = rows.groupBy("group").agg(
        *(
            F.ceil(F.count_if(on) / ROWS_PER_SHARD).alias(f"n_{side}")
            for side, on in sides.items()
        )
    )
    rows = LookupTable(counts.where("n_member > 0 AND n_asker > 0"), ["group"]).join(
        rows
    )
    for side in split:
        own = F.pmod(F.xxhash64(side), f"n_{side}")
        every = F.expr(f"sequence(0, n_{side} - 1)")
        shards = F.when(sides[side], F.array(own)).otherwise(every)
        rows = rows.withColumn(f"{side}_shard", F.explode(shards))
    return rows.drop("n_member", "n_asker")
