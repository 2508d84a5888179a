"""Byte-level BPE encoding and decoding of whole corpora, without a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.batches import to_binary
from framevec.errors import ConfigError
from framevec.llm.slices import Arrays, annotate_texts
from framevec.llm.transducer import ID_BYTES, MergeTransducer, Utf8Stream
from framevec.llm.words import lengths_to_offsets
from framevec.session import ship_package

# Pre-tokenizes into contractions, words, numbers, punctuation and whitespace. Merges never cross
# piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Size limit of each worker's cache of encoded pieces and their token ids.
MAX_CACHE_BYTES = 32 << 20
DECODE_CHUNK_TOKENS = 4096

_LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")
_UNICODE_NONCHARACTER = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token to merge rank (also its id), and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int] = field(hash=False, repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ConfigError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local file with a base64 token and its rank per line. Only the driver needs it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each text. Special tokens are treated as plain text.

    The ids are an integer array or, if ``packed``, a binary value of little-endian uint32s, the
    layout that training data loaders memory-map. With ``round_trip``, the same pass also decodes
    the ids into ``decoded_text``, so that a job can verify that the encoding is lossless.

    A null or empty text has no tokens. Texts of any length are encoded in linear time, without
    truncation. Rows are encoded independently and keep their columns, except those overwritten by
    the new ones. Code points that are unassigned in Arrow's Unicode tables are split like
    punctuation. Empty input produces empty output.
    """
    encode_func = _EncodeFunction(vocabulary, packed, round_trip)
    return annotate_texts(docs, encode_func, encode_func.fields)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded_text`` by decoding ``token_ids``, in either array or packed form.

    Null ``token_ids`` decode to null. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    ship_package(df.sparkSession)

    def decode_ids(batches: Arrays) -> Arrays:
        return map(TokenDecoder(vocabulary).decode_column, batches)

    decode_udf = F.arrow_udf(decode_ids, "string")
    return df.withColumn("decoded_text", decode_udf("token_ids"))


@dataclass(frozen=True)
class _EncodeFunction:
    """Implements :func:`encode`. Tasks on a worker share one instance and reuse its state."""

    vocabulary: Vocabulary
    packed: bool
    round_trip: bool

    @property
    def fields(self) -> pa.StructType:
        ids_type = pa.binary() if self.packed else pa.list_(pa.int32())
        decoded_field = {"decoded_text": pa.string()} if self.round_trip else {}
        return pa.struct(
            {"token_ids": ids_type, "n_tokens": pa.int64(), **decoded_field}
        )

    @cached_property
    def _coders(self) -> tuple[TextEncoder, TokenDecoder]:
        return TextEncoder(self.vocabulary), TokenDecoder(self.vocabulary)

    def __call__(self, slices: Arrays) -> Arrays:
        encoder, decoder = self._coders
        for texts in slices:
            flat_ids, n_tokens = encoder.encode(texts.to_pylist())
            ids = pa.ListArray.from_arrays(lengths_to_offsets(n_tokens), flat_ids)
            columns = [
                to_binary(flat_ids, n_tokens * ID_BYTES) if self.packed else ids,
                n_tokens,
            ]
            if self.round_trip:
                columns.append(decoder.decode_column(ids))
            yield pa.StructArray.from_arrays(columns, self.fields.names)


class TextEncoder:
    """Pre-tokenizes texts and runs the transducer once per distinct uncached piece."""

    def __init__(self, vocabulary: Vocabulary, max_cache_bytes: int = MAX_CACHE_BYTES):
        self._pattern = regex.compile(vocabulary.pattern)
        self._transducer = MergeTransducer(vocabulary.ranks)
        self._remembered_bytes = max_cache_bytes
        self._remembered = pa.schema(
            {"piece": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and the token count per text."""
        pieces, counts = _flatten_pieces(
            self._pattern.findall(text, concurrent=False) for text in texts
        )
        if mask_table := _build_unicode_mask_table(pieces.dictionary):
            pieces, counts = _flatten_pieces(
                self._split_masked(text, mask_table) for text in texts
            )
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        offsets = lengths_to_offsets(pc.binary_length(ids).to_numpy())[
            lengths_to_offsets(counts)
        ]
        return (
            np.frombuffer(_get_values_buffer(ids), "<i4"),
            np.diff(offsets) // ID_BYTES,
        )

    def _split_masked(self, text: str, mask_table: Mapping[int, str]) -> list[str]:
        return [
            text[m.start() : m.end()]
            for m in self._pattern.finditer(text.translate(mask_table))
        ]

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["piece"], distinct_pieces)
        )
        cache_misses = distinct_pieces.filter(
            pc.invert(pc.is_in(distinct_pieces, cache_hits["piece"]))
        )
        ids = pa.array(
            map(self._transducer.encode, cache_misses.to_pylist()), pa.binary()
        )
        new_entries = pa.table({"piece": cache_misses, "ids": ids})
        is_full = self._remembered.nbytes > self._remembered_bytes
        self._remembered = pa.concat_tables(
            [cache_hits if is_full else self._remembered, new_entries]
        )
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"]
            .take(pc.index_in(distinct_pieces, lookup["piece"]))
            .combine_chunks()
        )


def _flatten_pieces(
    split_texts: Iterable[list[str]],
) -> tuple[pa.DictionaryArray, list[int]]:
    """Return the concatenated pieces of all texts, and the piece count per text."""
    arrays = [pa.array(pieces, pa.binary()) for pieces in split_texts]
    return pa.concat_arrays(arrays).dictionary_encode(), list(map(len, arrays))


def _build_unicode_mask_table(pieces: pa.Array) -> dict[int, str]:
    """Build a translation table that masks letters and digits recognized only by ``regex``.

    That library adopts new Unicode versions well before Arrow and tiktoken do. Without masking, a
    text containing such a character would get different token ids here than at serving time.
    """

    def filter_unprintable(strings: pa.Array) -> list[str]:
        return strings.filter(pc.invert(pc.utf8_is_printable(strings))).to_pylist()

    candidates = set(
        _LETTER_OR_DIGIT.findall("".join(filter_unprintable(pieces.view(pa.string()))))
    )
    return {
        ord(char): _UNICODE_NONCHARACTER
        for char in filter_unprintable(pa.array(candidates, pa.string()))
    }


def _get_values_buffer(values: pa.BinaryArray) -> pa.Buffer:
    """Return the concatenated bytes of all values. The array must not be a slice of another."""
    return values.buffers()[2][: values.total_values_length]


class TokenDecoder:
    """Decodes token ids to text, including characters that span multiple tokens."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = {rank: token for token, rank in vocabulary.ranks.items()}
        self._unknown = max(tokens) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [tokens.get(rank, replacement) for rank in range(self._unknown + 1)]
        )

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode incrementally, yielding the characters completed by each chunk of ids."""
        utf8_stream = Utf8Stream()
        for ids in chunks:
            tokens = self._tokens.take(np.minimum(ids.astype(np.uint32), self._unknown))
            yield utf8_stream.feed(_get_values_buffer(tokens).to_pybytes())
        yield utf8_stream.close()

    def decode_column(self, column: pa.Array) -> pa.Array:
        return pa.array(
            [self._decode(value) if value.is_valid else None for value in column],
            pa.string(),
        )

    def _decode(self, value: pa.Scalar) -> str:
        if isinstance(value, pa.BinaryScalar):
            ids = np.frombuffer(value.as_buffer(), "<u4")
        else:
            ids = value.values.fill_null(self._unknown).to_numpy()
        starts = range(0, len(ids), DECODE_CHUNK_TOKENS)
        return "".join(
            self.stream(ids[start : start + DECODE_CHUNK_TOKENS] for start in starts)
        )
