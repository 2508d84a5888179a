"""Task-level operations on a group of token sets: build its union, prune queries, verify matches.

Each set has a ``size``, a number of ``copies``, and ``tokens``: the 64-bit hashes of the tokens it
may share with another set, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from framevec.batches import Batches
from framevec.llm.slices import slice_by_size
from framevec.llm.words import lengths_to_offsets

MAX_GROUP_SETS = 256
MAX_GROUP_TOKENS = 1 << 18

DOC_KEY_TYPE = pa.struct(
    {"unnamed": pa.bool_(), "doc_id": pa.int64(), "text_hash": pa.int64()}
)
# ``anchor`` is the smallest document key known to be in the set's connected component, and
# ``n_links`` is the number of links to documents of other sets.
LINKS_SCHEMA = pa.schema(
    {"set_id": pa.binary(), "anchor": DOC_KEY_TYPE, "n_links": pa.int64()}
)
_MEMBER_TYPE = pa.struct(
    [
        *LINKS_SCHEMA,
        ("size", pa.int64()),
        ("copies", pa.int64()),
        ("tokens", pa.binary()),
    ]
)
# ``shared`` is the maximum, over the sets in ``slots``, of the fraction of tokens that also occur
# in other documents. ``leads`` is true if the token is in the shorter prefix of one of those sets,
# which is the prefix used to match sets of at least the same size.
_ENTRY_TYPE = pa.struct(
    dict(
        token=pa.int64(),
        slots=pa.list_(pa.int32()),
        shared=pa.float32(),
        leads=pa.bool_(),
    )
)
GROUPS_SCHEMA = pa.schema(
    {
        "members": pa.list_(_MEMBER_TYPE),
        "union": pa.binary(),
        "entries": pa.list_(_ENTRY_TYPE),
    }
)
BRIDGES_SCHEMA = pa.schema([*LINKS_SCHEMA, ("reached", DOC_KEY_TYPE)])


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum token overlap a set of each size needs to meet the Jaccard threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


def _tokens(sets: pa.StructArray) -> list[np.ndarray]:
    return [
        np.frombuffer(value.as_buffer(), np.int64) for value in sets.field("tokens")
    ]


class TokenGroup:
    """A group of token sets, stored as bitmaps over the union of their tokens."""

    def __init__(self, members: pa.StructArray, union: np.ndarray, threshold: Fraction):
        self._union = pd.Index(union)
        self._threshold = threshold
        self._sizes = members.field("size").to_numpy()
        self._bits = self._bitmaps(members).T.copy()

    def _bitmaps(self, sets: pa.StructArray) -> np.ndarray:
        token_lists = _tokens(sets)
        positions = self._union.get_indexer(np.concatenate(token_lists))
        set_indices = np.repeat(np.arange(len(sets)), [len(arr) for arr in token_lists])
        set_indices = set_indices[positions >= 0]
        positions = positions[positions >= 0].astype(np.uint64)
        bitmaps = np.zeros((len(sets), len(self._union) // 64 + 1), np.uint64)
        np.bitwise_or.at(bitmaps, (set_indices, positions // 64), 1 << positions % 64)
        return bitmaps

    def search(self, queries: pa.StructArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each query that has matches, with the slots of the matching members.

        A query's overlap with the union is an upper bound on its overlap with any member, so
        queries with too little overlap are pruned before any members are compared.
        """
        bitmaps = self._bitmaps(queries)
        sizes = queries.field("size").to_numpy()
        upper_bounds = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        for query_idx in np.flatnonzero(
            upper_bounds >= min_required_overlap(sizes, self._threshold)
        ):
            nonzero_words = np.flatnonzero(bitmaps[query_idx])
            intersections = (
                self._bits[nonzero_words] & bitmaps[query_idx, nonzero_words, None]
            )
            overlaps = np.bitwise_count(intersections).sum(axis=0, dtype=np.int64)
            is_match = meets_jaccard_threshold(
                overlaps, self._sizes + sizes[query_idx], self._threshold
            )
            if len(slots := np.flatnonzero(is_match)):
                yield query_idx, slots


def form_groups(threshold: Fraction, max_sets: int, batches: Batches) -> Batches:
    """Pack consecutive sets into groups of bounded size, and link similar sets within each group."""
    for batch in batches:
        for row_slice in slice_by_size(
            batch["size"].to_numpy(), MAX_GROUP_TOKENS, max_sets
        ):
            sets = batch[row_slice].to_struct_array()
            key_order = pc.sort_indices(
                sets.field("first"),
                [(name, "ascending") for name in DOC_KEY_TYPE.names],
            )
            yield _build_group(sets.take(key_order), threshold)


def _build_group(sets: pa.StructArray, threshold: Fraction) -> pa.RecordBatch:
    union = pd.unique(np.concatenate(_tokens(sets)))
    copies = sets.field("copies").to_numpy()
    anchors = np.arange(len(sets))
    n_links = np.zeros(len(sets), np.int64)
    for slot, matches in TokenGroup(sets, union, threshold).search(sets):
        n_links[slot] = copies[matches[matches != slot]].sum()
        connected_anchors = anchors[np.append(matches, slot)]
        anchors[np.isin(anchors, connected_anchors)] = connected_anchors.min()

    link_fields = {
        "anchor": sets.field("first").take(anchors).cast(DOC_KEY_TYPE),
        "n_links": pa.array(n_links),
    }
    fields = [
        link_fields[name] if name in link_fields else sets.field(name)
        for name in _MEMBER_TYPE.names
    ]
    members = pa.StructArray.from_arrays(fields, _MEMBER_TYPE.names)
    columns = [
        _wrap_as_list_array(members),
        [union.tobytes()],
        _wrap_as_list_array(_build_prefix_entries(sets, threshold)),
    ]
    return pa.record_batch(columns, schema=GROUPS_SCHEMA)


def _build_prefix_entries(sets: pa.StructArray, threshold: Fraction) -> pa.StructArray:
    """Build the group's prefix-filter index, mapping each prefix token to the slots that have it.

    The rarest token shared by two matching sets precedes the rest of their overlap, so it comes
    before the last ``min_required_overlap - 1`` tokens of either set. The smaller set needs at
    least as much overlap as it would with a set of its own size, so its prefix is shorter still.
    """
    sizes = sets.field("size").to_numpy()
    token_lists = _tokens(sets)
    shared_fractions = ([len(arr) for arr in token_lists] / sizes).astype(np.float32)
    prefixes = [
        arr[: len(arr) - n + 1]
        for arr, n in zip(token_lists, min_required_overlap(sizes, threshold))
    ]
    tokens = np.concatenate(prefixes)
    slots = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(prefix) for prefix in prefixes]
    )
    max_positions = [len(arr) for arr in token_lists] - min_required_overlap(
        sizes, 2 * threshold / (1 + threshold)
    )
    in_short_prefix = (
        np.concatenate([np.arange(len(prefix)) for prefix in prefixes])
        <= max_positions[slots]
    )
    order = np.argsort(tokens, kind="stable")
    distinct_tokens, counts = np.unique(tokens, return_counts=True)
    offsets = lengths_to_offsets(counts)
    slots = slots[order]
    posting_lists = pa.ListArray.from_arrays(offsets, slots)
    max_shared = np.maximum.reduceat(shared_fractions[slots], offsets[:-1])
    in_short_prefix = np.logical_or.reduceat(in_short_prefix[order], offsets[:-1])
    return pa.StructArray.from_arrays(
        [distinct_tokens, posting_lists, max_shared, in_short_prefix], _ENTRY_TYPE.names
    )


def _wrap_as_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def match_group_queries(
    threshold: Fraction, group_table: pa.Table, query_table: pa.Table
) -> pa.Table:
    """Match the ``queries`` from other groups against the members of one group.

    Matching pairs are counted but not materialized. Each output row is either an ``n_links``
    increment for a ``set_id``, or an edge from one ``anchor`` to another (``reached``).
    """
    if not query_table.num_rows:
        return BRIDGES_SCHEMA.empty_table()
    members = group_table["members"][0].values
    group = TokenGroup(
        members, np.frombuffer(group_table["union"][0].as_buffer(), np.int64), threshold
    )
    copies = members.field("copies").to_numpy()
    n_links = np.zeros(len(members), np.int64)
    anchor_codes, anchors = pd.factorize(pd.Series(_get_anchor_keys(members)))
    rows, edges = [], set()
    for queries in (query_list.values for query_list in query_table["queries"]):
        set_ids, query_anchors = queries.field("set_id").to_pylist(), _get_anchor_keys(
            queries
        )
        query_copies = queries.field("copies").to_numpy()
        for query_idx, matches in group.search(queries):
            n_links[matches] += query_copies[query_idx]
            rows.append(
                {"set_id": set_ids[query_idx], "n_links": copies[matches].sum()}
            )
            edges.update(
                (query_anchors[query_idx], code)
                for code in np.unique(anchor_codes[matches])
            )
    link_counts = zip(members.field("set_id").to_pylist(), n_links)
    rows += [{"set_id": set_id, "n_links": n} for set_id, n in link_counts if n]
    rows += [
        {"anchor": query_anchor, "reached": anchors[code]}
        for query_anchor, code in edges
    ]
    return pa.Table.from_pylist(rows, BRIDGES_SCHEMA)


def _get_anchor_keys(sets: pa.StructArray) -> list[tuple]:
    return list(zip(*(field.to_pylist() for field in sets.field("anchor").flatten())))
