"""A bidirectional FM-index (Lam et al., 2009) over the words of one shard, with batched search.

The words are concatenated into one cyclic text, each preceded by a delimiter. A match is a pair of
equally sized suffix array intervals: one for the text and one for its reverse. Either can be narrowed
by another character while the other is kept in sync, so a match can be extended in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from framevec.llm.words import lengths_to_offsets

LEFT, RIGHT = -1, 1
_DELIMITER = 0


class _MatchState(NamedTuple):
    """A batch of matches being extended in one direction.

    ``word`` is the query index and ``at`` is the text position of its next character. ``ahead`` is
    the start of the interval being narrowed, and ``behind`` is the start of the one kept in sync.
    """

    word: np.ndarray
    at: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    size: np.ndarray

    def where(self, selector: np.ndarray) -> _MatchState:
        return _MatchState(*(column[selector] for column in self))


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort the rotations of a text by prefix doubling, until all ranks are distinct."""
    ranks, prefix_length = text, 1
    while True:
        distinct, ranks = np.unique(
            ranks << 32 | np.roll(ranks, -prefix_length), return_inverse=True
        )
        if len(distinct) == len(text):
            return np.argsort(ranks)
        prefix_length *= 2


class _BurrowsWheelerTransform:
    """The character preceding each sorted rotation, as a wavelet matrix with a rank array per bit."""

    def __init__(self, text: np.ndarray):
        chars = text[_build_suffix_array(text) - 1]
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_clear = (chars >> bit & 1) == 0
            self._levels.append((bit, lengths_to_offsets(is_clear)))
            chars = np.concatenate([chars[is_clear], chars[~is_clear]])
        # Offset from each character's run in the last matrix level to the rotations that start with it.
        _, run_starts, counts = np.unique(chars, return_index=True, return_counts=True)
        self._shifts = lengths_to_offsets(counts)[:-1] - run_starts

    @staticmethod
    def _descend(
        zero_ranks: np.ndarray, matches: _MatchState, is_set: np.ndarray
    ) -> _MatchState:
        """Narrow matches to characters with the given bit. Smaller ones sort first in the other interval."""
        zeros_before = zero_ranks[matches.ahead]
        n_zeros = zero_ranks[matches.ahead + matches.size] - zeros_before
        return matches._replace(
            ahead=np.where(
                is_set, zero_ranks[-1] + matches.ahead - zeros_before, zeros_before
            ),
            behind=matches.behind + is_set * n_zeros,
            size=np.where(is_set, matches.size - n_zeros, n_zeros),
        )

    def extend(self, matches: _MatchState, chars: np.ndarray) -> _MatchState:
        """Extend each match by its given character. Extensions not in the text have size 0."""
        for bit, zero_ranks in self._levels:
            matches = self._descend(zero_ranks, matches, (chars >> bit & 1) == 1)
        return matches._replace(ahead=matches.ahead + self._shifts[chars])

    def branch(self, matches: _MatchState) -> tuple[_MatchState, np.ndarray]:
        """Return every one-character extension found in the text, and the character each one adds."""
        chars = np.zeros_like(matches.at)
        for bit, zero_ranks in self._levels:
            parents, is_set = np.divmod(np.arange(2 * len(chars)), 2)
            matches = self._descend(zero_ranks, matches.where(parents), is_set)
            non_empty = np.flatnonzero(matches.size)
            matches = matches.where(non_empty)
            chars = (chars[parents] | is_set << bit)[non_empty]
        return matches._replace(ahead=matches.ahead + self._shifts[chars]), chars


class WordIndex:
    """An index of distinct, non-empty words in code-point order. A word's id is its position."""

    def __init__(self, words: Sequence[str]):
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        chars = np.unique(code_points, return_inverse=True)[1] + 1
        self._text = np.insert(chars, offsets, _DELIMITER)
        self._starts = offsets + np.arange(1, len(offsets) + 1)
        cyclic_text = self._text[:-1]
        self._towards = {
            LEFT: _BurrowsWheelerTransform(cyclic_text),
            RIGHT: _BurrowsWheelerTransform(cyclic_text[::-1]),
        }

    def one_edit_away(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair ``words`` with the indexed words reachable by one substitution or deletion in a window.

        Each search matches the longer side of its window exactly, up to the delimiter. It then
        reverses direction, crosses the window with one edit, and continues to the other delimiter.
        Only the first character of a repeated run is deleted, so each pair is found exactly once,
        by a single window.
        """
        word_offsets = self._starts[words]
        goes_right = starts >= self._starts[words + 1] - 1 - (word_offsets + stops)
        for step, mask, window_entry in (
            (RIGHT, goes_right, starts),
            (LEFT, ~goes_right, stops - 1),
        ):
            widths = (stops - starts)[mask]
            query_ids = words[mask]
            for matches in self._search(
                (word_offsets + window_entry)[mask], widths, step
            ):
                # Only whole words start with a delimiter, so their rank equals their word id.
                yield query_ids[matches.word], (
                    matches.behind if step == RIGHT else matches.ahead
                )

    def _search(
        self, positions: np.ndarray, widths: np.ndarray, step: int
    ) -> Iterator[_MatchState]:
        if not len(positions):
            return
        zeros = np.zeros_like(positions)
        full_sizes = np.full_like(positions, len(self._text) - 1)
        initial = _MatchState(
            np.arange(len(positions)), positions - step, zeros, zeros, full_sizes
        )
        seeds = _MatchState(
            *map(np.concatenate, zip(*self._to_delimiter(initial, -step)))
        )
        exact = seeds._replace(
            at=positions[seeds.word], ahead=seeds.behind, behind=seeds.ahead
        )
        for n_consumed in range(1, widths.max() + 1):
            extended, chars = self._towards[step].branch(exact)
            is_exact = chars == self._text[extended.at]
            substituted = extended.where(~is_exact & (chars != _DELIMITER))
            deleted = exact.where(self._text[exact.at] != self._text[exact.at - 1])
            edited = _MatchState(*map(np.concatenate, zip(substituted, deleted)))
            yield from self._to_delimiter(edited._replace(at=edited.at + step), step)
            exact = extended.where(is_exact & (widths[extended.word] > n_consumed))
            exact = exact._replace(at=exact.at + step)

    def _to_delimiter(self, matches: _MatchState, step: int) -> Iterator[_MatchState]:
        """Extend each match exactly along its query word, and yield those that reach the delimiter."""
        while len(matches.at):
            chars = self._text[matches.at]
            matches = (
                self._towards[step]
                .extend(matches, chars)
                ._replace(at=matches.at + step)
            )
            is_delimiter = chars == _DELIMITER
            if is_delimiter.any():
                yield matches.where(np.flatnonzero(is_delimiter & (matches.size > 0)))
            matches = matches.where(np.flatnonzero(~is_delimiter & (matches.size > 0)))
