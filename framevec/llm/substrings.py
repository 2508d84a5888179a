"""Substring deduplication with a count-min sketch prefilter.

1. Each block builds a sketch of its windows. The merged sketches give an upper bound on each
   window's count.
2. Only candidate duplicates are grouped, by their 128-bit hashes, to find the first document that
   contains each. There are no false negatives, since the sketch never underestimates.
3. Each block receives flags for the windows that occur in an earlier document, and removes them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from framevec.batches import to_binary
from framevec.errors import ConfigError
from framevec.llm import count_min
from framevec.llm.blocks import BLOCK_BYTES, DocumentBlocks
from framevec.llm.count_min import CountMinSketch
from framevec.llm.steps import checkpoint_and_cleanup
from framevec.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
)
from framevec.session import task_slots

_CLAIM_SCHEMA = count_min.message_schema("suspected", "high", "low", "doc_ids")
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    sketch: CountMinSketch | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller ``doc_id``, or starts earlier in
    the same document. Windows are matched against the original input, and words must match exactly.
    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (ranges of
    word positions, end exclusive) and ``kept_text`` (the remaining words, joined by single spaces).
    Other columns are ignored.

    A null text has no words, and nothing is removed from a text shorter than one window. A null
    ``doc_id`` sorts last. Rows with the same ``doc_id`` are not deduplicated against each other.
    Texts are never truncated. ``sketch`` (sized for the corpus by default) and ``block_bytes`` only
    affect performance, not the result. Empty input gives an empty result.
    """
    if window_words < 1:
        raise ConfigError("a window needs at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    sketch = sketch or CountMinSketch.sized_for(
        blocks.n_words, task_slots(docs.sparkSession)
    )
    estimates = checkpoint_and_cleanup(
        sketch.estimate(blocks, partial(_count_windows, window_words))
    )
    claims = blocks.revisit(
        estimates, partial(_claim, window_words, sketch), _CLAIM_SCHEMA
    )
    duplicate_flags = checkpoint_and_cleanup(
        count_min.apply_per_shard(claims, _resolve_claims)
    )
    return blocks.revisit(
        duplicate_flags,
        partial(_remove_duplicate_windows, window_words),
        _RESULT_SCHEMA,
    )


class _BlockWindows:
    """All windows in a block, sorted by hash and then by position."""

    def __init__(self, documents: pa.RecordBatch, length: int):
        self.words = TokenizedTexts(documents["text"])
        starts = self.words.window_starts(length)
        high, low = (window_hashes(half, length) for half in self.words.hashes())
        self.starts = starts[np.argsort(high[starts], kind="stable")]
        self.high, self.low = high[self.starts], low[self.starts]
        self.is_first = run_start_mask(self.high, self.low)
        self.owners = self.words.owners[self.starts]
        doc_ids = documents["key"].field("doc_id").fill_null(np.iinfo(np.int64).max)
        self.doc_ids = doc_ids.to_numpy()[self.owners]


def _count_windows(
    length: int, documents: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    windows = _BlockWindows(documents, length)
    first_indices = np.flatnonzero(windows.is_first)
    return windows.high[first_indices], np.diff(first_indices, append=len(windows.high))


def _claim(
    length: int,
    sketch: CountMinSketch,
    block: int,
    documents: pa.RecordBatch,
    levels: np.ndarray,
) -> pa.Table:
    """Emit the block's first ``doc_id`` for each distinct window that may be a duplicate."""
    windows = _BlockWindows(documents, length)
    first_indices = np.flatnonzero(windows.is_first)
    is_candidate = levels > 0
    messages = sketch.letters(
        block, windows.high[first_indices], suspected=is_candidate
    )
    offsets = lengths_to_offsets(pc.binary_length(messages["suspected"]).to_numpy())
    n_claims = np.diff(lengths_to_offsets(is_candidate)[offsets])
    claims = (
        arr[first_indices[is_candidate]]
        for arr in (windows.high, windows.low, windows.doc_ids)
    )
    payloads = [to_binary(arr, n_claims * arr.itemsize) for arr in claims]
    return pa.table([*messages.columns, *payloads], schema=_CLAIM_SCHEMA)


def _resolve_claims(letters: pa.Table) -> pa.Table:
    """For each block, flag the distinct windows that were also claimed by a smaller ``doc_id``."""
    is_candidate = count_min.read_payloads(letters, "suspected", np.bool_)
    high, low, doc_ids = (
        count_min.read_payloads(letters, name, np.int64)
        for name in ("high", "low", "doc_ids")
    )
    order = np.lexsort((doc_ids, low, high))
    is_first = run_start_mask(high[order], low[order])
    doc_ids = doc_ids[order]
    is_duplicate = np.zeros(len(is_candidate), bool)
    is_duplicate[np.flatnonzero(is_candidate)[order]] = (
        doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1]
    )
    return count_min.build_responses(letters, is_duplicate, like="suspected")


def _remove_duplicate_windows(
    length: int, _block: int, documents: pa.RecordBatch, beaten: np.ndarray
) -> pa.Table:
    windows = _BlockWindows(documents, length)
    words = windows.words
    group_ids = np.cumsum(windows.is_first) - 1
    in_other_block = beaten[group_ids] > 0
    in_this_block = windows.doc_ids > windows.doc_ids[windows.is_first][group_ids]
    in_this_text = ~run_start_mask(group_ids, windows.owners)
    is_removed = words.covered(
        windows.starts[in_other_block | in_this_block | in_this_text], length
    )

    n_removed = words.totals(is_removed)
    kept_words = pa.ListArray.from_arrays(
        lengths_to_offsets(words.counts - n_removed),
        words.values.filter(~is_removed).cast(pa.string()),
    )
    doc_ids = documents["key"].field("doc_id")
    ranges = _mask_to_ranges(words, is_removed)
    columns = [
        doc_ids,
        words.counts,
        n_removed,
        ranges,
        pc.binary_join(kept_words, " "),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)


def _mask_to_ranges(words: TokenizedTexts, mask: np.ndarray) -> pa.Array:
    """Return, for each text, the ranges of word positions where ``mask`` is true."""
    bounds = np.append(np.flatnonzero(run_start_mask(mask, words.owners)), len(mask))
    starts, ends = (arr[mask[bounds[:-1]]] for arr in (bounds[:-1], bounds[1:]))
    text_offsets = words.offsets[words.owners[starts]]
    ranges = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), ranges)
