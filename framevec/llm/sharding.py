"""Sharding by extendible hashing (Fagin et al., 1979).

All documents start in one bucket. A bucket that is over the byte limit splits on the next bit of
the documents' hashes, until every bucket fits. Each shard is therefore named by a hash prefix, and
when the corpus grows, only the documents in overflowing shards move.

Prefixes are stored as integers with a leading 1 bit, so the parent of bucket ``b`` is ``b >> 1``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.files import escape_glob
from framevec.llm.columns import hash_columns, unpack_row
from framevec.operators.skew import LookupTable, add_running_aggregates
from framevec.session import cut_and_measure, cut_lineage

SHARD_BYTES = 32 << 20
HASH_BITS = 62
# Fixed size overhead per document, so that a shard cannot hold unlimited empty documents.
ID_BYTES = 8
# Extra bits a directory page indexes beyond the depth at which uniform buckets would fit.
SPARE_BITS = 2


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each document's ``n_bytes`` and its ``shard``, so that no shard exceeds ``max_bytes``.

    A document's size is its UTF-8 text length plus ``ID_BYTES``. It is hashed by id and text,
    either of which may be null. A shard's name is ``s`` followed by its prefix bits, and a shard
    that is exactly full does not split. Duplicate rows, which no hash bit can separate, fill an
    overflow chain of shards: ``s01-0``, ``s01-1`` and so on. A shard can exceed the limit only if
    it holds a single oversized document.

    The new columns replace any with the same names, and empty input produces no shards. Shard names
    do not depend on row order or partitioning.
    """
    return _compute_shard_assignments(docs, max_bytes)[0]


def _compute_shard_assignments(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with their shards, and the bit depth at which uniform buckets would fit."""
    if max_bytes < 1:
        raise ConfigError("a shard must hold at least one byte")
    hashed = docs.select(
        F.struct("*").alias("row"),
        (
            F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + (1 << HASH_BITS)
        ).alias("hash"),
        (F.zeroifnull(F.octet_length("text")).cast("bigint") + ID_BYTES).alias(
            "n_bytes"
        ),
    )
    pages = list(_iter_directory_pages(hashed, max_bytes))
    assigned = hashed.withColumn("home", F.lit(None))
    for depth, page in pages:
        joined = page.join(assigned.withColumn("slot", _hash_prefix(depth)), "left")
        assigned = joined.select(
            *hashed.columns, F.coalesce("home", "leaf").alias("home")
        )

    assigned = assigned.select(
        "row", "n_bytes", "home.*", F.lit(None).cast("bigint").alias("link")
    )
    if any(page.measured["n_chains"] for _, page in pages):
        assigned = assigned.where("link_rows IS NULL").unionByName(
            _chain_overflow_buckets(assigned)
        )
    shard_name = F.concat_ws("-", F.overlay(F.bin("bucket"), F.lit("s"), 1), "link")
    return (
        unpack_row(assigned, n_bytes=F.col("n_bytes"), shard=shard_name),
        pages[0][0] - SPARE_BITS,
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard, sorted by id, into ``shard=NAME`` under the new ``path``.

    Null ids sort first. Ties are broken by text, and then by a hash of the other columns. There is
    one partition per hash prefix, so each task writes about one shard regardless of corpus size.
    Returns the rows of :func:`assign_shards`, read back from the written files.
    """
    assigned, depth = _compute_shard_assignments(docs, max_bytes)
    prefix = F.expr(
        f"conv(0 || rpad(regexp_extract(shard, '^s([01]*)'), {depth}, '0'), 2, 10)"
    )
    chain_index = F.zeroifnull(F.substring_index("shard", "-", -1).try_cast("bigint"))
    partition_id = F.pmod(prefix.cast("bigint") + chain_index, F.lit(1 << depth)).cast(
        "int"
    )
    tiebreaker = hash_columns(name for name in assigned.columns if name != "text")
    partitioned = assigned.repartitionById(1 << depth, partition_id)
    sorted_df = partitioned.sortWithinPartitions("shard", "doc_id", "text", tiebreaker)
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(assigned.schema).parquet(escape_glob(path))


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _iter_directory_pages(
    df: DataFrame, max_bytes: int
) -> Iterator[tuple[int, LookupTable]]:
    """Yield each directory page with its depth, the number of hash bits that index its slots.

    The first page almost always resolves all buckets. Further pages cover only the slots that are
    still over the limit, so one deep bucket does not double the whole directory.
    """
    pending = df.groupBy("hash").agg(
        F.sum("n_bytes").alias("n_bytes"), F.max("n_bytes").alias("largest")
    )
    pending, metrics = cut_and_measure(pending, fullest=F.sum("n_bytes"))
    depth = -1
    while True:
        bits_needed = ((metrics["fullest"] or 0) // max_bytes).bit_length() + SPARE_BITS
        min_depth = depth + 1
        depth = min(HASH_BITS, depth + 1 + bits_needed)
        page = LookupTable(
            _build_directory_page(pending, min_depth, depth, max_bytes),
            ["slot"],
            fullest=F.max(F.when(F.isnull("leaf"), F.col("slot_bytes"))),
            n_chains=F.count("leaf.link_rows"),
        )
        yield depth, page
        metrics = page.measured
        if not metrics["fullest"]:
            return
        unresolved = page.join(pending.withColumn("slot", _hash_prefix(depth))).where(
            "leaf IS NULL"
        )
        pending = cut_lineage(unresolved.select(pending.columns))


def _build_directory_page(
    hashes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``slot`` of ``depth`` bits to its ``leaf``, or to null if it must split further."""
    size_aggs = F.sum("n_bytes").alias("n_bytes"), F.max("largest").alias("largest")
    slots = hashes.groupBy(_hash_prefix(depth).alias("slot")).agg(
        F.count("*").alias("n"), *size_aggs
    )
    buckets = (
        slots.withColumn(
            "unused", F.explode(F.sequence(F.lit(0), F.lit(depth - min_depth)))
        )
        .groupBy(F.expr("shiftright(slot, unused) AS bucket"), "unused")
        .agg(F.sum("n").alias("n"), *size_aggs)
    )

    def should_split(n_bytes: Column, n_hashes: Column) -> Column:
        return (n_bytes > max_bytes) & (n_hashes > 1)

    sibling_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_splits = should_split(
        F.sum("n_bytes").over(sibling_window), F.sum("n").over(sibling_window)
    )
    is_leaf = ~should_split(F.col("n_bytes"), F.col("n"))
    overflows = F.col("n_bytes") > F.greatest("largest", F.lit(max_bytes))
    rows_per_shard = F.when(overflows, F.expr(f"{max_bytes} div largest"))
    leaf = F.struct("bucket", rows_per_shard.alias("link_rows"))
    return (
        buckets.withColumn(
            "exists", parent_splits | (F.col("unused") == depth - min_depth)
        )
        .where(F.col("exists") & (is_leaf | (F.col("unused") == 0)))
        .select(
            F.expr(
                "explode(sequence(bucket << unused, ((bucket + 1) << unused) - 1)) AS slot"
            ),
            F.when(is_leaf, leaf).alias("leaf"),
            F.col("n_bytes").alias("slot_bytes"),
        )
    )


def _chain_overflow_buckets(assigned: DataFrame) -> DataFrame:
    """Number the rows of unsplittable buckets and divide them into chained shards that fit."""
    overflow_rows = assigned.where("link_rows IS NOT NULL")
    with_row_ids = cut_lineage(
        overflow_rows.withColumn("tag", F.monotonically_increasing_id())
    )
    numbered = add_running_aggregates(
        with_row_ids, "bucket", ["tag"], {"number": F.lit(1)}
    )
    chain_index = F.expr("(number - 1) div greatest(link_rows, 1)")
    return numbered.withColumn("link", chain_index).select(assigned.columns)
