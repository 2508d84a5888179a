"""Whitespace tokenization of text batches into flat arrays, and n-gram hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class TokenizedTexts:
    """A batch of non-null texts, split on ASCII whitespace and flattened into one token array.

    ``ids`` are indices into ``vocabulary``, and ``owners`` holds each token's text index. Text
    ``i`` has ``counts[i]`` tokens, starting at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.greater(pc.binary_length(token_lists.flatten()), 0)
        self.values = token_lists.flatten().filter(is_non_empty)
        self.owners = (
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        )
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)
        encoded = self.values.dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's 128-bit hash as two arrays of 64-bit halves."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, vocab_bytes)), "<u8"
        )
        return halves[0::2][self.ids], halves[1::2][self.ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all ``length``-token windows that fit within one text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the tokens covered by the windows at ``starts``, which must be unique."""
        deltas = np.zeros(len(self.ids) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + length] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text."""
        return np.diff(lengths_to_offsets(token_values)[self.offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine ordered pairs of 64-bit hashes, using the SplitMix64 multipliers."""
    mixed = left * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 32
    mixed += right
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 29
    return mixed


def rehash(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Rehash the values with an independent hash function for each ``seed``."""
    return combine_hashes(combine_hashes(hashes, seed), 0)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` values along axis 0, doubling the window each step."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    return hashes
