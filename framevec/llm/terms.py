"""Vectorized term tokenization that classifies each UTF-8 byte of a slice of texts once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framevec.llm.words import lengths_to_offsets

# UTF-8 encodes U+00C0 to U+00FF as this lead byte followed by one continuation byte.
_LATIN1_LEAD_BYTE = 0xC3


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def in_search_term(data: np.ndarray) -> np.ndarray:
    """Return a byte mask for lowercase ASCII letters, digits and all non-ASCII code points."""
    return (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data > 0x7F)
    )


def in_latin_word(data: np.ndarray) -> np.ndarray:
    """Return a byte mask for lowercase ASCII letters and code points U+00C0 to U+00FF."""
    is_lead = data == _LATIN1_LEAD_BYTE
    mask = _in_char_range(data, "a", "z") | is_lead
    mask[1:] |= is_lead[:-1]
    return mask


def tokenize_terms(
    texts: pa.Array, is_term_byte: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts, returning all terms in order and the term count of each text.

    A term is a maximal run of bytes accepted by ``is_term_byte`` after A-Z are lowercased.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.large_string())
    _, offsets, data = lowercased.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(lowercased) + 1)
    data = np.frombuffer(data or b"", np.uint8, offsets[-1])
    in_term = is_term_byte(data)
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    lengths = np.flatnonzero(in_term & ~continues_term[1:]) + 1 - starts
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(data[in_term]),
    ]
    terms = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return terms, np.diff(starts.searchsorted(offsets))
