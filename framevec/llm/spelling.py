"""Cluster spelling variants by mapping each rare word to a frequent word at edit distance 1.

A single edit falls in one half of a word and leaves the other half unchanged. Each word is
therefore searched twice, each time with a *window* that may contain the edit, and all of its
matches are identical to it outside that window. The text outside the window is the *key* used to
partition words into shards. Each shard builds a bidirectional FM-index of its words, where a search
matches one half exactly and extends across the other with one error. An insertion is detected as
the inverse deletion.

If a key is skewed, its window is halved again so that every shard fits in a task. Shards return one
summary row per word, so word pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from framevec.batches import Batches, map_batches
from framevec.errors import ConfigError
from framevec.llm.columns import sanitize_text
from framevec.llm.fm_index import WordIndex
from framevec.llm.slices import (
    SLICE_BYTES,
    SMALL_BATCH_CONF,
    release_memory,
    slice_texts,
)
from framevec.llm.steps import CHECKPOINT_CONF, checkpoint_and_cleanup, skew_join
from framevec.llm.terms import in_latin_word, tokenize_terms
from framevec.operators.skew import LookupTable, spread
from framevec.session import cut_and_measure, settings, ship_package, task_slots

SHARD_CHARS = 200_000

_WORD_COUNT_SCHEMA = pa.schema({"word": pa.string(), "n": pa.int64()})
_SUMMARY_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "form": pa.string(),
        "form_n": pa.int64(),
    }
)


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Count words with at least ``min_length`` code points and ``min_count`` occurrences.

    Returns ``word`` and its count ``n``. Words are runs of A-Z, a-z and U+00C0 to U+00FF in
    ``text``, with A-Z lowercased. Texts are never truncated, null or empty texts have no words, and
    duplicate rows are all counted. Other columns are ignored. Empty input gives an empty result.
    """
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = map_batches(
        texts, partial(_count_words_in_batches, min_length), _WORD_COUNT_SCHEMA
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def group_spellings(
    words: DataFrame, min_ratio: float = 2, shard_letters: int = SHARD_CHARS
) -> DataFrame:
    """Map each ``word``, with frequency ``n``, to its most likely canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbour if that is at least ``min_ratio`` times as
    frequent, and null otherwise. Ties are broken by code-point order. ``root`` is the last word in
    the chain of forms, or the word itself if it has no form. ``n_near`` is the number of
    neighbours, and ``form_n`` is the frequency of the form.

    Returns one row per distinct word. Counts of duplicate words are summed, and rows with a null or
    empty word, or a null or non-positive count, are dropped. Words may have any length. Other
    columns are ignored, and empty input gives an empty result. ``shard_letters`` only affects
    performance, not the result.
    """
    if not min_ratio > 1 or shard_letters < 1:
        raise ConfigError(
            "a form must be more frequent than its variants, and a shard not empty"
        )
    spark = words.sparkSession
    ship_package(spark)
    sanitized = words.select(
        sanitize_text("word").alias("word"), F.col("n").cast("bigint")
    )
    word_counts = (
        sanitized.where("word <> '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with settings(spark, CHECKPOINT_CONF | SMALL_BATCH_CONF):
        vocabulary, metrics = cut_and_measure(
            word_counts, n_letters=F.sum(F.length("word"))
        )

    searches, n_chars = _build_search_keys(
        vocabulary, metrics["n_letters"] or 0, shard_letters
    )
    n_shards = max(math.ceil(n_chars / shard_letters), task_slots(spark))
    sharded = spread(
        searches.withColumn("shard", F.pmod("key", F.lit(n_shards))), "shard"
    )
    summaries = sharded.groupBy("shard").applyInArrow(
        _search_shard, from_arrow_schema(_SUMMARY_SCHEMA)
    )

    best_candidate = F.min(
        F.when(F.isnotnull("form"), F.struct(-F.col("form_n"), "form", "form_n"))
    )
    form = F.when(best_candidate["form_n"] >= F.max("n") * min_ratio, best_candidate)
    word_forms = checkpoint_and_cleanup(
        vocabulary.unionByName(summaries, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            form["form"].alias("form"),
            F.max("n").alias("n"),
            F.zeroifnull(F.sum("n_near")).alias("n_near"),
            form["form_n"].alias("form_n"),
        )
    )
    return _resolve_roots(word_forms).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _count_words_in_batches(min_length: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], 4 * SLICE_BYTES):
            tokens, _ = tokenize_terms(batch["text"][row_slice], in_latin_word)
            words, counts = tokens.value_counts().flatten()
            word_counts = pa.record_batch(
                [words.cast(pa.string()), counts], schema=_WORD_COUNT_SCHEMA
            )
            yield word_counts.filter(
                pc.greater_equal(pc.utf8_length(words), min_length)
            )
    release_memory()


def _build_search_keys(
    vocabulary: DataFrame, n_chars: int, limit: int
) -> tuple[DataFrame, int]:
    """Return one row per word and ``key``, and the total character count of those rows.

    The window from ``start`` to ``stop`` applies to words of a given ``length``. A word is a query
    at its own length, and also a match candidate for queries that are one character longer.
    """
    lengths = F.explode(F.sequence(F.length("word"), F.length("word") + 1))
    pending = vocabulary.withColumn("length", lengths).selectExpr(
        "*", "0 AS start", "length AS stop"
    )
    completed, n_chars = [], 4 * n_chars
    while True:
        halves = _halve_windows(pending)
        by_key = halves.where("stop - start > 1").groupBy("key")
        key_sizes = by_key.agg(
            F.sum(F.length("word")).alias("n_letters"), F.count("*").alias("n_words")
        )
        oversized = key_sizes.where(
            (F.col("n_letters") > limit) & (F.col("n_words") > 1)
        )
        hot_keys = LookupTable(oversized, ["key"], n_letters=F.sum("n_letters"))
        if hot_keys.is_empty:
            return reduce(DataFrame.unionByName, completed, halves), n_chars
        completed.append(hot_keys.join(halves, "left_anti"))
        pending = checkpoint_and_cleanup(hot_keys.join(halves, "left_semi"))
        n_chars += hot_keys.measured["n_letters"]


def _halve_windows(df: DataFrame) -> DataFrame:
    midpoint = "shiftright(start + stop, 1)"
    halves_expr = f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)"
    key = F.expr(
        "xxhash64(length, start, stop, left(word, start), right(word, length - stop))"
    )
    halves = df.selectExpr("word", "n", "length", halves_expr)
    return halves.where("start < stop").withColumn("key", key)


def _search_shard(searches: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour within one shard."""
    _, key_ids, n_words = np.unique(
        searches["key"], return_inverse=True, return_counts=True
    )
    searches = searches.filter(n_words[key_ids] > 1).sort_by("word")
    if not len(searches):
        return _SUMMARY_SCHEMA.empty_table()
    encoded = searches["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = searches["n"].to_numpy()
    by_frequency = np.argsort(-counts, kind="stable")
    ranks = np.argsort(by_frequency)

    is_query = lengths[word_ids] == searches["length"].to_numpy()
    windows = (searches[bound].to_numpy()[is_query] for bound in ("start", "stop"))
    n_near = np.zeros_like(counts)
    best_ranks = np.full_like(counts, len(words))
    for query_ids, match_ids in WordIndex(words.to_pylist()).one_edit_away(
        word_ids[is_query], *windows
    ):
        # Equal-length words match in both directions, but a shorter word never searches for a
        # longer one, so add the reverse pairs.
        is_shorter = lengths[match_ids] < lengths[query_ids]
        query_ids, match_ids = np.append(query_ids, match_ids[is_shorter]), np.append(
            match_ids, query_ids[is_shorter]
        )
        np.add.at(n_near, query_ids, 1)
        np.minimum.at(best_ranks, query_ids, ranks[match_ids])
    matched_ids = np.flatnonzero(n_near)
    form_ids = by_frequency[best_ranks[matched_ids]]
    columns = [
        words.take(matched_ids),
        n_near[matched_ids],
        words.take(form_ids),
        counts[form_ids],
    ]
    return pa.table(columns, schema=_SUMMARY_SCHEMA)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find each word's root by pointer jumping. Counts grow along a chain, so chains are short."""
    roots = word_forms.where("form IS NULL").withColumn("root", F.col("word"))
    variants = word_forms.where("form IS NOT NULL").withColumn("root", F.col("form"))
    while True:
        next_hops = variants.selectExpr("word AS root", "root AS further")
        with settings(word_forms.sparkSession, CHECKPOINT_CONF):
            joined, metrics = cut_and_measure(
                skew_join(variants, next_hops, "root", "left"),
                n_moved=F.count("further"),
            )
        variants = joined.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )
        if not metrics["n_moved"]:
            return roots.unionByName(variants)
