"""An exact Jaccard self-join on word shingles using a token-group matrix (Li et al., 2021).

1. A count-min sketch ranks all shingles by frequency. Documents with too many corpus-unique
   shingles cannot match anything and are pruned. The remaining documents are collapsed into one set
   if they differ only in such unique shingles. This covers exact duplicates as well as a template
   filled in a million times.
2. Sets are sorted by MinHash signature, so that similar sets are adjacent, and are split into
   groups of bounded size. Each group stores the union of its tokens.
3. The token-group matrix, built for the sets' rarest tokens, gives each set's candidate groups.
4. A set's overlap with a group's union is an upper bound on its overlap with every member. Only
   groups that pass this filter have their members compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.batches import map_batches
from framevec.errors import ConfigError
from framevec.llm import token_groups
from framevec.llm.blocks import BLOCK_BYTES, DocumentBlocks
from framevec.llm.bridges import all_bridges, resolve_anchor_roots, connecting_bridges
from framevec.llm.columns import document_key
from framevec.llm.count_min import CountMinSketch
from framevec.llm.steps import checkpoint_and_cleanup, skew_join
from framevec.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    rehash,
    run_start_mask,
    window_hashes,
)
from framevec.session import task_slots

SIGNATURE_LENGTH = 3

_PROFILE_SCHEMA = pa.schema(
    {
        "key": token_groups.DOC_KEY_TYPE,
        "n_shingles": pa.int64(),
        "set_id": pa.binary(),
        "copies_link": pa.bool_(),
        "signature": pa.binary(),
        "tokens": pa.binary(),
    }
)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    group_sets: int = token_groups.MAX_GROUP_SETS,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's set contains the 64-bit
    hashes of its distinct ``shingle_words``-word shingles; a shorter document forms a single shingle.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    in the document's connected component. Other columns are ignored. ``count_links`` adds
    ``n_links``, which requires comparing all pairs within each cluster of near-duplicates.

    A null text or one without words has an empty set and no links. The threshold is inclusive.
    Rows that share a ``doc_id`` are treated as separate documents. Null ids are linked like any
    other, but ``component_id`` is null only if all ids in the component are null. Texts are never
    truncated, and an empty input gives an empty result. ``group_sets`` and ``block_bytes`` affect
    only performance.
    """
    find_bridges, count_cols = (
        (all_bridges, ["n_links"]) if count_links else (connecting_bridges, [])
    )
    linked_df = _link_documents(
        docs, shingle_words, similarity, find_bridges, group_sets, block_bytes
    )
    return linked_df.selectExpr(
        "key.doc_id", "n_shingles", "root.doc_id AS component_id", *count_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    group_sets: int = token_groups.MAX_GROUP_SETS,
) -> DataFrame:
    """Keep one row, with all its columns, per connected component of :func:`jaccard_join`.

    The row with the smallest ``doc_id`` (nulls last) is kept, with ties broken by the smallest text
    hash. Rows with the same id and text are treated as one row.
    """
    linked_df = _link_documents(
        docs, shingle_words, similarity, connecting_bridges, group_sets, BLOCK_BYTES
    )
    roots_df = checkpoint_and_cleanup(
        linked_df.where("key = root").select("key").distinct()
    )
    keyed_df = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["key"])
        .join(roots_df.hint("merge"), "key")
        .select("row.*")
    )


def _link_documents(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    find_bridges: Callable[[DataFrame, Fraction], DataFrame],
    group_sets: int,
    block_bytes: int,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and ``root`` (its component's smallest key)."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ConfigError(
            "shingles need at least one word, and the similarity must be in (0, 1]"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    blocks = DocumentBlocks(docs, block_bytes)
    sketch = CountMinSketch.sized_for(blocks.n_words, task_slots(docs.sparkSession))
    levels_df = checkpoint_and_cleanup(
        sketch.estimate(blocks, partial(_count_shingles, shingle_words))
    )
    profile_block = partial(_profile_shingle_sets, shingle_words, threshold)
    profiles_df = checkpoint_and_cleanup(
        blocks.revisit(levels_df, profile_block, _PROFILE_SCHEMA)
    )

    candidates_df = profiles_df.where("set_id IS NOT NULL")
    groups_df = checkpoint_and_cleanup(
        _group_candidates(candidates_df, threshold, group_sets)
    )
    bridges_df = find_bridges(groups_df, threshold)
    linked_df = skew_join(
        candidates_df, _resolve_set_components(groups_df, bridges_df), "set_id"
    ).selectExpr(
        "key",
        "n_shingles",
        "n_other_links + if(copies_link, copies - 1, 0) AS n_links",
        "if(n_links > 0, root, key) AS root",
    )
    singletons_df = profiles_df.where("set_id IS NULL")
    return linked_df.union(
        singletons_df.selectExpr("key", "n_shingles", "0L AS n_links", "key AS root")
    )


def _extract_shingles(
    length: int, documents: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct (shingle hash, row index) pairs, sorted by hash."""
    words = TokenizedTexts(pc.ascii_lower(documents["text"]))
    hashes = words.hashes()[0]
    starts = words.window_starts(length)
    chunks = [(window_hashes(hashes, length)[starts], words.owners[starts])]
    for n_words in range(1, length):
        short_rows = np.flatnonzero(words.counts == n_words)
        positions = words.offsets[short_rows] + np.arange(n_words)[:, None]
        chunks.append((window_hashes(hashes[positions], n_words)[0], short_rows))
    tokens, row_ids = map(np.concatenate, zip(*chunks))
    order = np.argsort(tokens, kind="stable")
    order = order[run_start_mask(tokens[order], row_ids[order])]
    return tokens[order], row_ids[order]


def _count_shingles(
    length: int, documents: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_extract_shingles(length, documents)[0], return_counts=True)


def _profile_shingle_sets(
    length: int,
    threshold: Fraction,
    _block: int,
    documents: pa.RecordBatch,
    levels: np.ndarray,
) -> pa.Table:
    """Compute the size of every set, and profile those with enough shared tokens to be candidates."""
    tokens, row_ids = _extract_shingles(length, documents)
    levels = levels[np.cumsum(run_start_mask(tokens)) - 1]
    sizes = np.bincount(row_ids, minlength=len(documents))
    n_shared = np.bincount(row_ids[levels > 0], minlength=len(documents))
    is_candidate = (sizes > 0) & (
        n_shared >= token_groups.min_required_overlap(sizes, threshold)
    )

    order = np.flatnonzero(is_candidate[row_ids] & (levels > 0))
    order = order[np.lexsort((levels[order], row_ids[order]))]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    set_ids, signatures, shared_tokens = ([None] * len(documents) for _ in range(3))
    seen_set_ids = set()
    for row in np.flatnonzero(is_candidate):
        shared_indices = order[offsets[row] : offsets[row + 1]]
        set_ids[row] = xxhash.xxh3_128_digest(
            tokens[shared_indices], seed=int(sizes[row])
        )
        if set_ids[row] not in seen_set_ids:
            seen_set_ids.add(set_ids[row])
            signatures[row] = _minhash_signature(
                tokens[shared_indices], levels[shared_indices]
            )
            shared_tokens[row] = tokens[shared_indices].tobytes()
    copies_link = token_groups.meets_jaccard_threshold(n_shared, 2 * sizes, threshold)
    columns = [documents["key"], sizes, set_ids, copies_link, signatures, shared_tokens]
    return pa.table(columns, schema=_PROFILE_SCHEMA)


def _minhash_signature(tokens: np.ndarray, levels: np.ndarray) -> bytes:
    """Compute a MinHash weighted towards frequent tokens, so a near-duplicate's edits rarely change it."""
    hashes = np.stack([rehash(tokens, seed) for seed in range(SIGNATURE_LENGTH)])
    exponential_keys = -np.log((hashes + 0.5) / 2.0**64) / levels
    return tokens[exponential_keys.argmin(axis=1)].tobytes()


def _group_candidates(
    candidates_df: DataFrame, threshold: Fraction, group_sets: int
) -> DataFrame:
    sets_df = candidates_df.groupBy("set_id").agg(
        F.min("key").alias("first"),
        F.count("*").alias("copies"),
        F.max("n_shingles").alias("size"),
        F.max("signature").alias("signature"),
        F.max("tokens").alias("tokens"),
    )
    sort_cols = "signature", "set_id"
    sorted_df = sets_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    build_groups = partial(token_groups.form_groups, threshold, group_sets)
    groups_df = map_batches(sorted_df, build_groups, token_groups.GROUPS_SCHEMA)
    return groups_df.withColumn("group", F.monotonically_increasing_id())


def _resolve_set_components(groups_df: DataFrame, bridges_df: DataFrame) -> DataFrame:
    """Return each set's ``copies``, ``root``, and number of links to documents in other sets."""
    link_counts_df = bridges_df.where("set_id IS NOT NULL")
    external_links_df = link_counts_df.groupBy("set_id").agg(
        F.sum("n_links").alias("n_outside")
    )
    return (
        groups_df.select(F.inline("members"))
        .join(resolve_anchor_roots(bridges_df).hint("merge"), "anchor", "left")
        .join(external_links_df.hint("merge"), "set_id", "left")
        .selectExpr(
            "set_id",
            "copies",
            "coalesce(root, anchor) AS root",
            "n_links + zeroifnull(n_outside) AS n_other_links",
        )
    )
