"""Licence detection by fuzzy matching of short notices.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match contains at least one
seed verbatim. A single Aho-Corasick pass over a text finds the seeds of all notices. Only the few
words around each seed are then verified, using the ``regex`` library's fuzzy matching.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.llm.slices import Arrays, annotate_texts

_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_NOTICE_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(_NOTICE_MATCH_TYPE)}
)


def normalise(text: str) -> str:
    """Lower-case A-Z, split on non-alphanumeric ASCII characters, and join with single spaces."""
    return b" ".join(text.encode().translate(_NORMALISATION_TABLE).split()).decode()


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a licence, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        object.__setattr__(self, "phrase", normalise(self.phrase))
        if not 0 <= self.max_edits < len(self.phrase):
            raise ConfigError(
                f"notice {self.phrase!r} cannot take {self.max_edits} edits"
            )


# Short phrases must match exactly, since one edit could match another licence or ordinary text.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1.0"),
    LicenseNotice("gfdl", "free documentation license", 2),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("reserved", "all rights reserved", 2),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Find whole-word spans in each text that match a notice within its ``max_edits``.

    Adds the following columns, replacing any with the same names:

    - ``notices``: each match's ``label``, ``phrase``, ``edits``, first ``word`` index and code
      point offsets ``start`` to ``end`` (exclusive), in text order. All exact matches are listed.
      A fuzzy match is dropped if it overlaps a better match of its phrase, or an equally good
      earlier one.
    - ``licenses``: the distinct labels, sorted.
    - ``license_score``: the best match's fraction of unedited characters, or 0 without a match.
    - ``n_words``: the word count of the text, as tokenised by :func:`normalise`.

    Null or empty text has no matches. Each row is scanned independently and without truncation, and
    an empty input gives an empty result.
    """
    if not notices:
        raise ConfigError("a licence scan needs at least one notice")

    def scan_texts(slices: Arrays) -> Arrays:
        matcher = NoticeMatcher(notices)
        for texts in slices:
            yield pa.array(
                [matcher.scan(text) for text in texts.to_pylist()], _RESULT_TYPE
            )

    scores = F.transform(
        "notices", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return annotate_texts(docs, scan_texts, _RESULT_TYPE).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct("notices.label")),
            "license_score": F.coalesce(F.array_max(scores), F.lit(0.0)),
        }
    )


class _Match(NamedTuple):
    notice: int
    edits: int
    start: int
    end: int


class NoticeMatcher:
    """Matches licence notices using a seed automaton and fuzzy verification patterns."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = list(dict.fromkeys(notices))
        self._seeds = ahocorasick.Automaton()
        self._patterns = []
        for notice_idx, notice in enumerate(self._notices):
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * n // n_seeds for n in range(n_seeds + 1)
            ):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
            fuzzy_patterns = (
                f"(?:{regex.escape(phrase)}){{e<={edits}}}" for edits in range(n_seeds)
            )
            self._patterns.append(
                [regex.compile(pattern) for pattern in fuzzy_patterns]
            )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the text's word count and its notice matches."""
        normalised = normalise(text)
        padded = f" {normalised} "
        spans = {
            span
            for last_pos, seed_refs in self._seeds.iter(padded)
            for notice_idx, seed_end in seed_refs
            for span in self._word_spans(padded, notice_idx, last_pos + 1 - seed_end)
        }
        matches = _select_best_matches(
            sorted(filter(None, (self._verify(padded, *span) for span in spans)))
        )
        n_words = normalised.count(" ") + bool(normalised)
        return n_words, list(self._locate(text, padded, matches)) if matches else []

    def _word_spans(
        self, padded: str, notice_idx: int, start: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield candidate whole-word spans for a notice expected to begin at ``start``."""
        notice = self._notices[notice_idx]
        max_edits = notice.max_edits
        end = start + len(notice.phrase)

        def find_spaces_near(offset: int) -> list[int]:
            window = range(
                max(0, offset - max_edits), min(len(padded), offset + max_edits + 1)
            )
            return [pos for pos in window if padded[pos] == " "]

        for left, right in product(find_spaces_near(start - 1), find_spaces_near(end)):
            if left + 1 < right:
                yield notice_idx, left + 1, right

    def _verify(
        self, padded: str, notice_idx: int, start: int, end: int
    ) -> _Match | None:
        for edits, pattern in enumerate(self._patterns[notice_idx]):
            if pattern.fullmatch(padded[start:end]):
                return _Match(notice_idx, edits, start, end)
        return None

    def _locate(self, text: str, padded: str, matches: list[_Match]) -> Iterator[tuple]:
        """Map offsets in the normalised text to word indices, then to original text offsets."""
        words = [word.span() for word in _WORD_PATTERN.finditer(text)]
        first_word, cursor = 0, 1
        for match in sorted(matches, key=lambda m: (m.start, m.notice)):
            first_word = first_word + padded.count(" ", cursor, match.start)
            cursor = match.start
            last_word = first_word + padded.count(" ", match.start, match.end)
            notice = self._notices[match.notice]
            yield notice.label, notice.phrase, match.edits, first_word, words[
                first_word
            ][0], words[last_word][1]


def _select_best_matches(sorted_matches: list[_Match]) -> list[_Match]:
    selected = []
    for _, candidates in groupby(sorted_matches, key=lambda m: m.notice):
        covered: set[int] = set()
        for match in candidates:
            if match.edits == 0 or covered.isdisjoint(range(match.start, match.end)):
                covered.update(range(match.start, match.end))
                selected.append(match)
    return selected
