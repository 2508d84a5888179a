"""Small test corpora. All texts, keys and passwords in them are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "one two",
    "a b c",
    "ÄÖ äö İ K ſ straße 😀 漢字 e\u0301",
    "no\xa0break\u2003space\x85next\x1cfile\x00nul",
    "same line\nsame line\n\n \nsame line\r\n same line\nlast",
    "la " * 70,
    "| # $$ <b>& 100% *</b>",
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _fields _salt _slice block bucket component_id group hash host kept key n_words N_TOKENS notices
    origin path position root route row secrets shard size template ticket verdict
""".split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    parts = []
    for _ in range(n_words):
        word = "".join(
            "aeioubdkmt"[int(digit)] for digit in str(rng.randrange(vocab_size))
        )
        parts += word, rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
    return "".join(parts[:-1]) + "."


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows with nulls, exact and near duplicates, shared passages and long texts."""
    rng = random.Random(7)
    originals = [generate_text(rng, rng.randrange(30, 250)) for _ in range(30)]
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *originals,
        *[originals[0]] * 25,
        *(
            apply_random_edits(rng, text, rng.randrange(5))
            for text in originals[:8] * 5
        ),
        *(
            f"{generate_text(rng, n)} {passage} {generate_text(rng, 3)}"
            for n in range(1, 40, 2)
        ),
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    null_id_text = generate_text(rng, 40)
    rows += [
        (None, originals[1]),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
    ]
    return rows + rows[:4] + [(rows[5][0], originals[2]), (2**62, originals[3])]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, any ``extra_ddl`` columns and conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), f"doc_id bigint, text string{extra_ddl}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit(1), F.lit(2))})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
