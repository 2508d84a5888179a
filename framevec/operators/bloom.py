"""A Bloom filter of bounded size in built-in functions, for keys too many to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.schema import quoted

# The filter is a table of at most this many 64-bit words, which takes under 64 MB to broadcast.
MAX_WORDS = 1 << 20
# A key sets three bits of one word. At this load, about one other key in a hundred gets through.
KEYS_PER_WORD = 4


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those surely not among ``keys`` and the others.

    If the filter cannot hold all ``n_keys``, it takes only as many leading columns of ``on`` as
    fit. So list them from the coarsest to the finest, such as video, frame, cell.
    """
    while n_keys > MAX_WORDS * KEYS_PER_WORD and len(on) > 1:
        on = on[:-1]
        n_keys = keys.agg(F.approx_count_distinct(F.xxhash64(*on))).first()[0]
    digest = f"xxhash64({', '.join(map(quoted, on))})"
    word = F.expr(
        f"({digest} >>> 18) % {min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)} AS _word"
    )
    bits = F.expr(
        " | ".join(f"(1L << int(({digest} >> {at}) & 63))" for at in (0, 6, 12))
    )
    words = keys.groupBy(word).agg(F.bit_or(bits).alias("_bits"))
    probed = rows.select("*", word).join(F.broadcast(words), "_word", "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(bits) == bits
    return tuple(
        probed.where(it).drop("_word", "_bits") for it in (~may_match, may_match)
    )
