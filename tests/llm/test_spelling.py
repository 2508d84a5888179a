from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framevec.llm import spelling
from framevec.llm.fm_index import WordIndex
from framevec.llm.spelling import count_words, group_spellings
from tests.llm import plain
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def make_words_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "word string, n bigint")
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.text("abé😀", min_size=1, max_size=5), min_size=1, max_size=40),
    st.integers(1, 5),
)
def test_finds_each_substitution_and_deletion_once_for_any_window_width(words, width):
    words = sorted(words)
    search_windows = [
        (word_id, start, min(start + width, len(word)))
        for word_id, word in enumerate(words)
        for start in range(0, len(word), width)
    ]
    matches = WordIndex(words).one_edit_away(*np.array(search_windows).T)
    assert Counter(
        (words[a], words[b]) for pairs in matches for a, b in zip(*pairs)
    ) == Counter(
        (a, b)
        for a in words
        for b in words
        if len(b) <= len(a) and plain.are_one_edit_apart(a, b)
    )


def test_word_counts_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        *[(1, "ÀÉîÕü×Straße STRASSE strasse² naïveĀnaïve")] * 3,
    ]
    counts = Counter(word for _, text in rows for word in plain.letter_runs(text))
    expected = [(word, n) for word, n in counts.items() if len(word) >= 4 and n >= 3]
    assert to_multiset(
        count_words(make_documents_df(spark, rows), min_length=4)
    ) == to_multiset(expected)


def test_grouping_matches_reference_for_chains_ties_long_words_and_edge_cases(spark):
    rng = random.Random(3)
    counts = {
        "".join(rng.choices("abÿ", k=rng.randint(1, 7))): 2 ** rng.randrange(5)
        for _ in range(500)
    }
    counts |= {"chain" + "x" * steps: 2**steps for steps in range(40)}
    long_word = "".join(rng.choices("abcdef", k=3000))
    counts |= {long_word: 6, long_word[1:]: 3, long_word + "a": 4, "z" * 100_000: 1}
    edge_case_rows = [
        (None, 5),
        ("", 5),
        ("lost", None),
        ("lost", 0),
        ("twice", 2),
        ("twice", 2),
    ]
    grouped_df = group_spellings(
        make_words_df(spark, [*counts.items(), *edge_case_rows])
    )
    assert to_multiset(grouped_df) == to_multiset(
        plain.group_spellings(counts | {"twice": 4})
    )


def test_splits_skewed_prefix_key_without_losing_pairs(spark):
    rng = random.Random(4)
    counts = {
        "inter" + "".join(rng.choices("abcd", k=5)): rng.randint(1, 9)
        for _ in range(600)
    }
    words_df = make_words_df(spark, counts.items())
    search_keys_df, _ = spelling._build_search_keys(
        words_df.select("word", "n"), 0, limit=1000
    )
    assert search_keys_df.groupBy("key").count().agg(F.max("count")).first()[0] <= 100
    assert to_multiset(group_spellings(words_df, shard_letters=1000)) == to_multiset(
        plain.group_spellings(counts)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(count_words(make_documents_df(spark, []))).collect() == []
