"""Secret scanning using known patterns and a compression-based novelty score.

Names, words and placeholders resemble their context or common code and so compress well, while keys
do not. A candidate string in a sensitive context is appended to the surrounding text and compressed
with Zstandard, using a dictionary of identifiers. It is reported if it adds nearly as many bytes as
a random alphanumeric string would. That baseline has the same length as the candidate, since short
strings compress poorly regardless of content, while long ones approach their entropy.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.llm.slices import Arrays, annotate_texts

MIN_NOVELTY = 0.75
# Characters of context on each side of a candidate used to compute its novelty.
CONTEXT_CHARS = 512
# Minimum length of a candidate in a URL, or after a keyword that is not bound to a value.
MIN_UNBOUND_CHARS = 20
PLACEHOLDER = "[SECRET]"

# Patterns that are always reported, as (kind, regex, minimum length of the capture group).
SECRET_PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"([A-Za-z0-9+/_.=-]+)"
        ),
        6,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]{16,})"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
_SECRET_KEYWORDS = "pass(?:word|wd|phrase)|pwd|secret|token|key|auth|bearer|credential|signature|cookie|session"
# Token prefixes used by well-known services.
_TOKEN_PREFIXES = r"\b(?:gh[opsru]_|xox[abprs]-|sk[-_]|glpat-)"
_CAMEL_CASE_BOUNDARY = "(?<=[a-z])(?=[A-Z])|(?=[A-Z][a-z])"
# Matches a token prefix, the username before a password in a URL, or a secret keyword that is a
# whole segment of an identifier. A keyword is *unbound* unless it is a command-line option, names
# a bearer token or key block, or is followed by an assignment, a call or a quote.
_KEYWORD_PATTERN = re.compile(
    rf"""(?ax) (?i:{_TOKEN_PREFIXES}) | ://[^\s/:@]*+:(?=[^\s/@]++@)
    | (?P<option>--)? (?:(?<![A-Za-z])|{_CAMEL_CASE_BOUNDARY})
      (?P<word>(?i:(?:access|api|app|auth|o|private|secret)?(?:{_SECRET_KEYWORDS})
                   (?:s|id|ori[sz]ation|entication)?))
      (?:(?![A-Za-z])|{_CAMEL_CASE_BOUNDARY}) [\w-]*+
      (?P<binding>(?<=-----) | ["'\]]*+\ *+[:=>] | \( | ,?\ *+["'`] | \ is\b)?"""
)
# Every text with a secret matches this prefilter, which Arrow runs much faster than Python would.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_KEYWORDS}|{_TOKEN_PREFIXES})|://[^/:@]*:|AKIA|[0-9a-f]{{24}}"
)
_CANDIDATE = re.compile(
    r"[A-Za-z0-9+/_~!#$%^*-](?:\.?[A-Za-z0-9+/_~!#$%^*-]){11,}+={0,2}"
)
# A URL, with or without its scheme, or a DOI, up to any query string or password.
_URL = (
    r"(?:(?<=:)//|(?<![\w.-])(?:(?:[a-z0-9-]++\.)++[a-z]++|10\.[0-9]{4,}+)/)"
    r"""[^\s?@:,"'<>]*+"""
)
_URL_OR_CANDIDATE = re.compile(f"(?P<link>{_URL})|{_CANDIDATE.pattern}")
_URL_PART = re.compile(r"[^/.#]+")
_SEPARATOR = re.compile(r"[^A-Za-z0-9]+")
_READABLE_PART = re.compile(
    r"(?:[A-Za-z][a-z]*+|[A-Z]*+)[0-9]*+|[0-9]++[A-Za-z][0-9]*+|..."
)
_WORD_OR_NUMBER = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# A non-blank line, capturing its indentation and its content.
_LINE = re.compile(r"(?m)^([^\S\n]*+)(.*\S)")
_CONTINUATION_SUFFIXES = (":", "=", ",", "+", "\\", "|", ">")
_BRACKET = re.compile(r"[][(){}]")
# The header of a function, class or control-flow block, whose body is code rather than a value.
_CODE_BLOCK_HEADER = re.compile(
    r"(?:(?:async|export|private|pub|public|static) )*"
    r"(?:class|def|elif|except|fn|for|func|function|if|while|with) .*[:{]|.*\) ?\{"
)
# The start of a PEM key block, a heredoc or a quoted value.
_OPENING_DELIMITER = re.compile(
    r"(-----)BEGIN [A-Z0-9 ]*KEY|<<[-~]?['\"]?([A-Z_]+)|[:=] *[bfr]?(\"{3}|'{3}|[\"'`])"
)
# The last line of a PEM key block, which may be too short to match as a candidate.
_PEM_KEY_TAIL = re.compile(
    r"(?:\s|\\[nr])++([A-Za-z0-9+/]{1,11}={0,2})(?:\s|\\[nr])++(?:=\S{4}\s+)?-----END"
)

# Words common in identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account address admin algorithm application argument attribute authentication
    authorization backend bearer bucket buffer builder cache callback certificate change client
    cluster column command config configuration connection console content context controller cookie
    create credential current customer database decode decrypt default delete deploy development
    directory disabled document dummy element enabled encode encrypt endpoint environ environment
    error event example exception expire factory false field file filter format function generate
    global google group handler header here hidden identifier identity index input insert instance
    interface internal invalid keyboard length local location login manager message method missing
    model module name network none null number object option output parameter password path payload
    placeholder policy primary private process production profile project property provider public
    query random read redacted refresh region register remote remove replace repository request
    required reset resource response result sample schema secret secure security server service
    session settings signature source staging state storage store string system table target
    template test timeout token true type undefined update user username validate value variable
    vault verify version write your
""".split()
_COMMON_SEQUENCES = "0123456789012345678901234567890 abcdefghijklmnopqrstuvwxyz api_key get set the for from"

_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "novelty": pa.float64(),
    }
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    novelty: float | None = None


def scan_secrets(
    docs: DataFrame, min_novelty: float = MIN_NOVELTY, identifiers: Sequence[str] = ()
) -> DataFrame:
    """Add each text's ``secrets``, and a ``redacted_text`` column with their values masked.

    A secret has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and
    ``value_start``, which for an assignment comes after the name. Secrets are ordered by start and
    then by kind: first ``SECRET_PATTERNS`` (leftmost, non-overlapping matches of each pattern),
    then ``novel``. A novel string follows a keyword such as "bearer", is not already covered by
    those patterns, is not made of plain words and numbers, and has a ``novelty`` of at least
    ``min_novelty``, where a random string scores 1. ``identifiers`` adds custom names to the
    compression dictionary.

    For a keyword bound to a value, the rest of its line and all continuation lines are scanned.
    For an unbound keyword, only long, random-looking strings outside URLs on the same line are
    considered. There is no maximum string or line length.

    A null or empty text has no secrets and is left unchanged. Each row is scanned independently
    and in full. Input columns are preserved, except those replaced by new columns of the same
    name. Empty input gives empty output.
    """
    fields = pa.struct(
        {"secrets": pa.list_(_SECRET_TYPE), "redacted_text": pa.string()}
    )

    def scan_texts(slices: Arrays) -> Arrays:
        scanner = SecretScanner(min_novelty, identifiers)
        for texts in slices:
            prefiltered = pc.if_else(
                pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
            )
            results = ((text, scanner.scan(text)) for text in prefiltered.to_pylist())
            yield pa.array(
                [
                    (secrets, _redact(text, secrets) if secrets else None)
                    for text, secrets in results
                ],
                fields,
            )

    scanned = annotate_texts(docs, scan_texts, fields)
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


class SecretScanner:
    def __init__(
        self, min_novelty: float = MIN_NOVELTY, identifiers: Sequence[str] = ()
    ):
        words = [*IDENTIFIER_WORDS, *_COMMON_SEQUENCES.split()]
        case_variants = (
            "_".join(words),
            "-".join(words),
            "_".join(words).upper(),
            " ".join(words).title(),
        )
        content = "\n".join([*case_variants, *identifiers]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=19)
        self._compressor = zstandard.ZstdCompressor(level=19, dict_data=dictionary)
        self._min_novelty = min_novelty

    def scan(self, text: str) -> list[Secret]:
        secrets = [
            Secret(kind, *match.span(), match.start(1))
            for kind, pattern, min_length in SECRET_PATTERNS
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        matched_mask = bytearray(len(text))
        for secret in secrets:
            matched_mask[secret.value_start : secret.end] = b"\1" * (
                secret.end - secret.value_start
            )
        for start, end in (match.span() for match in _iter_sensitive_strings(text)):
            if not all(matched_mask[start:end]):
                if (novelty := self.novelty(text, start, end)) >= self._min_novelty:
                    secrets.append(Secret("novel", start, end, start, novelty))
                    if tail := _PEM_KEY_TAIL.match(text, end):
                        secrets.append(
                            Secret("novel", *tail.span(1), tail.start(1), novelty)
                        )
        return sorted(secrets, key=lambda x: x.start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes a string adds to its context, relative to a random string."""
        candidate = text[start:end]
        baseline = "".join(
            random.Random(0).choices(ascii_letters + digits, k=len(candidate))
        )
        raw_context = (
            text[end : end + CONTEXT_CHARS]
            + text[max(0, start - CONTEXT_CHARS) : start]
        )
        # Strip duplicates and other keys, which may share a prefix and would lower the score.
        filtered_context = _CANDIDATE.sub(
            lambda m: "" if _looks_random(m[0]) else m[0], raw_context
        )
        context = filtered_context.replace(candidate, "")
        context_size, candidate_size, baseline_size = (
            self._size(context + suffix) for suffix in ("", candidate, baseline)
        )
        return max(1, candidate_size - context_size) / max(
            1, baseline_size - context_size
        )

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))


def _looks_random(string: str) -> bool:
    """Check whether a string switches between cases and digits more often than identifiers do."""
    return 4 * len(_WORD_OR_NUMBER.findall(string)) > len(string)


def _is_secret_candidate(string: str, is_loose: bool) -> bool:
    if is_loose and (len(string) < MIN_UNBOUND_CHARS or not _looks_random(string)):
        return False
    return not all(map(_READABLE_PART.fullmatch, _SEPARATOR.split(string)))


def _iter_sensitive_strings(text: str) -> Iterator[re.Match]:
    for line, start, bound_start in _iter_sensitive_lines(text):
        for match in _URL_OR_CANDIDATE.finditer(text, *line.span()):
            is_loose = match.start() < bound_start
            if match.start() < start:
                continue
            if match["link"]:
                parts = () if is_loose else _URL_PART.finditer(text, *match.span())
                yield from (
                    part
                    for part in parts
                    if _is_secret_candidate(part[0], is_loose=True)
                )
            elif _is_secret_candidate(match[0], is_loose):
                yield match


def _find_keyword_offsets(text: str, line: re.Match) -> tuple[int, int]:
    """Return the offsets of a line's first keyword and first bound keyword (line end if absent)."""
    first_offset = line.end()
    for match in _KEYWORD_PATTERN.finditer(text, *line.span()):
        first_offset = min(first_offset, match.start())
        is_unbound = match["word"] and match["binding"] is None and not match["option"]
        if not is_unbound or match["word"].lower() == "bearer":
            return first_offset, match.start()
    value_on_next_line = first_offset < line.end() and line[2].endswith(":")
    return first_offset, line.end() - value_on_next_line


def _iter_sensitive_lines(text: str) -> Iterator[tuple[re.Match, int, int]]:
    """Yield each line in a keyword's scope, with the start offsets of any scope and of a bound one.

    A value continues after a line with a continuation suffix, on lines indented or listed below its
    keyword, on lines that a long string wraps onto, and until its brackets, quotes or key block are
    closed. A new paragraph resets any unclosed brackets and single-character quotes.
    """
    delimiter = ""
    bracket_depth = 0
    keyword_indent = None
    is_continued = False
    may_wrap = False
    prev_end = 0
    for line in _LINE.finditer(text):
        indent, content = len(line[1]), line[2]
        if not indent and text.count("\n", prev_end, line.start()) > 1:
            bracket_depth = 0
            delimiter = delimiter if len(delimiter) > 1 else ""
        if (
            keyword_indent is not None
            and indent + content.startswith("- ") <= keyword_indent
        ):
            keyword_indent = None
        prev_end, (start, bound_start) = line.end(), _find_keyword_offsets(text, line)
        has_bound_keyword = bound_start < line.end()
        if may_wrap and _CANDIDATE.fullmatch(content):
            start = bound_start = line.start()
        if delimiter or bracket_depth or keyword_indent is not None or is_continued:
            start = bound_start = line.start()
        may_wrap = content.endswith(
            tuple(_CANDIDATE.findall(text, start, line.end())[-1:])
        )
        if start < line.end():
            yield line, start, bound_start
        if bound_start == line.end():
            continue
        is_code_fence = is_continued and not delimiter and content.startswith("```")
        delimiter = (
            "```"
            if is_code_fence and content.count("```") == 1
            else _get_pending_delimiter(content, delimiter)
        )
        is_continued = content.endswith(_CONTINUATION_SUFFIXES)
        if not _CODE_BLOCK_HEADER.fullmatch(content):
            keyword_indent = (
                indent
                if has_bound_keyword and keyword_indent is None
                else keyword_indent
            )
            for bracket in _BRACKET.findall(text, bound_start, line.end()):
                bracket_depth = max(0, bracket_depth + (1 if bracket in "([{" else -1))


def _get_pending_delimiter(line: str, delimiter: str) -> str:
    """Return the closing delimiter pending after ``line``, given the one pending before it."""
    pos = 0
    while (pos := line.find(delimiter, pos)) >= 0:
        if not (opening := _OPENING_DELIMITER.search(line, pos + len(delimiter))):
            return ""
        delimiter = "-----END" if opening[1] else opening[2] or opening[3]
        pos = opening.end()
    return delimiter


def _redact(text: str, secrets: Sequence[Secret]) -> str:
    """Replace secret values with ``PLACEHOLDER``, merging overlapping spans."""
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += text[cursor:start], PLACEHOLDER
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
