"""The tokenizer's state machines: a BPE encoder and an incremental UTF-8 decoder."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from os.path import commonprefix
from typing import NamedTuple

# Token ids are packed as little-endian unsigned integers of this many bytes.
ID_BYTES = 4
MAX_TRANSITIONS = 400_000

_BYTES = [bytes([value]) for value in range(256)]


class LazyTable(dict):
    """A cache that computes entries on first access and is cleared when it reaches capacity."""

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class _Emission(NamedTuple):
    """The packed ids emitted by a transition, and the number of pending bytes they consume."""

    ids: bytes
    n_bytes: int


class MergeTransducer:
    """Byte-pair encoding (BPE) as a deterministic transducer that reads each byte once.

    A token sequence is the BPE encoding of its bytes if and only if that holds for every adjacent
    pair (Berglund et al., 2024). A nondeterministic transducer can therefore guess where each token
    ends and validate it against the previous token. This class is its subset construction, built
    lazily from the input. A state is identified by the bytes read but not yet emitted, and
    represents all candidate start positions of the current token. Tokens are emitted once all
    candidates agree on them. The lookahead is bounded by the vocabulary (Berglund and van der
    Merwe, 2023).
    """

    def __init__(self, ranks: Mapping[bytes, int], capacity: int = MAX_TRANSITIONS):
        self._ranks = ranks
        self._tokens = {self._id(token): token for token in ranks}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._transitions = LazyTable(self._determinise, capacity)
        self._emissions = LazyTable(self._emission, capacity // 4)
        self._final_outputs = LazyTable(self._final_output, capacity // 2)
        self._is_stable = LazyTable(self._survives_merging, capacity // 4)

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece of text as packed token ids."""
        transitions = self._transitions
        state = b""
        outputs = []
        for byte in piece:
            state += _BYTES[byte]
            if emission := transitions[state]:
                state = state[emission.n_bytes :]
                outputs.append(emission.ids)
        outputs.append(self._final_outputs[state])
        # A vocabulary may contain tokens that merges cannot produce. These only match whole pieces.
        return self._id(piece) if piece in self._ranks else b"".join(outputs)

    def step(self, state: bytes, byte: int) -> tuple[bytes, bytes]:
        """Consume one byte, returning the next state and any packed ids that are now final."""
        state += _BYTES[byte]
        ids, n_bytes = self._transitions[state] or (b"", 0)
        return state[n_bytes:], ids

    def _id(self, token: bytes) -> bytes:
        return self._ranks[token].to_bytes(ID_BYTES, "little")

    def _spell(self, ids: bytes) -> list[bytes]:
        return [
            self._tokens[ids[pos : pos + ID_BYTES]]
            for pos in range(0, len(ids), ID_BYTES)
        ]

    def _determinise(self, pending: bytes) -> _Emission | None:
        """Return the output common to all candidate tokenizations of the ``pending`` bytes."""
        starts = [pos for pos in range(len(pending)) if pending[pos:] in self._prefixes]
        common_ids = commonprefix(
            [self._final_outputs[pending[:pos]] for pos in starts]
        )
        return self._emissions[
            common_ids[: len(common_ids) - len(common_ids) % ID_BYTES]
        ]

    def _emission(self, ids: bytes) -> _Emission | None:
        return _Emission(ids, sum(map(len, self._spell(ids)))) if ids else None

    def _final_output(self, pending: bytes) -> bytes:
        """Return the ids to flush at end of input: the only valid tokenization of ``pending``."""
        for pos in range(len(pending)):
            if (last_token := pending[pos:]) in self._ranks:
                prefix_ids = self._final_outputs[pending[:pos]]
                if self._is_stable[prefix_ids[-ID_BYTES:] + self._id(last_token)]:
                    return prefix_ids + self._id(last_token)
        return b""

    def _survives_merging(self, ids: bytes) -> bool:
        """Check that merging, lowest rank first, reproduces exactly the given one or two tokens."""
        tokens = self._spell(ids)
        get_rank = self._ranks.get
        no_merge = float("inf")
        parts = [_BYTES[byte] for byte in b"".join(tokens)]
        pair_ranks = [get_rank(a + b, no_merge) for a, b in zip(parts, parts[1:])]
        while (min_rank := min(pair_ranks, default=no_merge)) != no_merge:
            pos = pair_ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del pair_ranks[pos]
            for i in range(max(pos - 1, 0), min(pos + 1, len(pair_ranks))):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts == tokens


class Utf8Stream:
    """An incremental UTF-8 decoder that buffers an incomplete trailing character.

    The buffered bytes are its only state. Invalid UTF-8 is replaced with U+FFFD, and the output
    does not depend on chunk boundaries.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        data = self._held + chunk
        # Any non-continuation byte resets the decoder, so the last three bytes determine its state.
        n_read = n_missing = 0
        for byte in data[-3:]:
            if byte >= 0xC0:
                n_read = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif byte >= 0x80 and n_missing > 1:
                n_read, n_missing = n_read + 1, n_missing - 1
            else:
                n_read = n_missing = 0
        n_complete = len(data) - n_read
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
