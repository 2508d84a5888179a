"""Quality filtering with hard rules and an isolation forest trained on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framevec.batches import Batches, map_batches
from framevec.llm.isolation_forest import N_TREES, SAMPLES_PER_TREE, IsolationForest
from framevec.llm.slices import Arrays, annotate_texts
from framevec.llm.steps import skew_join
from framevec.llm.words import TokenizedTexts
from framevec.operators.bloom import split_by_bloom_filter
from framevec.session import cut_and_measure

SAMPLE_ROWS = N_TREES * SAMPLES_PER_TREE
# Number of equal-width score bins. The bin edges are the candidate thresholds.
SCORE_HISTOGRAM_BINS = 1000

STATISTICS = (
    # Number of words (split on ASCII whitespace) and their total length in code points.
    "n_words",
    "word_chars",
    # Occurrences of the characters # * $ % & | < >.
    "n_symbols",
    # Number of words with no letters, and the count of the most frequent word.
    "n_letterless_words",
    "n_top_word",
    # Words covered by a repeated trigram, including its first occurrence.
    "n_repeat_words",
    # Non-blank lines, duplicates of an earlier line, and lines without terminal punctuation.
    "n_lines",
    "n_dup_lines",
    "n_open_lines",
)
# Features are normalized by word or line count, so that length alone is not an anomaly.
_RATIO_DENOMINATORS = {
    "word_chars": "n_words",
    "n_symbols": "n_words",
    "n_letterless_words": "n_words",
    "n_top_word": "n_words",
    "n_repeat_words": "n_words",
    "n_dup_lines": "n_lines",
    "n_open_lines": "n_lines",
}
_STATISTIC_TYPES = dict.fromkeys(STATISTICS, pa.int64())


@dataclass(frozen=True)
class HardRules:
    """Limits that reject a document regardless of its anomaly score. Values at a limit pass."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> str:
        too_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return f"(n_words < {self.min_words} OR {too_repetitive})"


@dataclass(frozen=True)
class QualityModel:
    """Keeps the documents that pass ``rules`` and whose score is at most ``threshold``."""

    rules: HardRules
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rules: HardRules = HardRules(),
        sample_rows: int = SAMPLE_ROWS,
        max_clean_loss: float = 0.01,
    ) -> QualityModel:
        """Train on ``labels``, which has columns ``doc_id`` and ``quality`` (1 if clean, 0 if not).

        Only labelled documents that pass the rules are used. The forest is fitted on a hash-based
        sample of at most ``sample_rows`` of them. The threshold is then calibrated on all of them
        to minimize misclassifications while rejecting at most a ``max_clean_loss`` fraction of the
        clean ones. Null labels are ignored, and conflicting labels for an id resolve to the lowest.
        Unless there are both clean and bad examples, the forest rejects nothing.
        """
        doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
        doc_labels = (
            labels.groupBy(doc_id)
            .agg((F.min("quality") > 0).alias("is_clean"))
            .dropna()
        )
        _, maybe_labelled = split_by_bloom_filter(
            docs.select(doc_id, "text"), doc_labels, ["doc_id"], labels.count()
        )
        passing = (
            add_text_statistics(maybe_labelled)
            .where(f"NOT {rules.failed()}")
            .drop("text")
        )
        examples, metrics = cut_and_measure(
            skew_join(passing, doc_labels, "doc_id"), n_rows=F.count("*")
        )
        sample = _sample_by_hash(examples, metrics["n_rows"], sample_rows)
        forest = IsolationForest.fit(
            _compute_ratios(sample), sample["is_clean"].to_numpy()
        )
        return cls(
            rules, forest, _calibrate_threshold(examples, forest, max_clean_loss)
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the ``STATISTICS``, ``anomaly_score``, ``base_failed`` (hard rules) and ``kept``.

        Existing columns with these names are replaced. A null or empty text has all-zero statistics
        and so fails the minimum word count. Each row is scored independently on its full text,
        without a shuffle. A score equal to the threshold is kept. Empty input gives empty output.
        """
        fields = pa.struct(_STATISTIC_TYPES | {"anomaly_score": pa.float64()})

        def score_texts(slices: Arrays) -> Arrays:
            for stats in map(_compute_statistics, slices):
                scores = self.forest.scores(_compute_ratios(stats))
                yield pa.StructArray.from_arrays([*stats.columns, scores], fields.names)

        failed = F.expr(self.rules.failed())
        return annotate_texts(docs, score_texts, fields).withColumns(
            {
                "base_failed": failed,
                "kept": ~failed & (F.col("anomaly_score") <= self.threshold),
            }
        )


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each text. A null text is treated as empty."""

    def compute_text_statistics(slices: Arrays) -> Arrays:
        return (_compute_statistics(texts).to_struct_array() for texts in slices)

    return annotate_texts(docs, compute_text_statistics, pa.struct(_STATISTIC_TYPES))


def _compute_statistics(texts: pa.Array) -> pa.RecordBatch:
    words = TokenizedTexts(texts)
    vocabulary = words.vocabulary
    vocab_stats = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_letterless_words": pc.invert(pc.match_substring_regex(vocabulary, r"\pL")),
    }
    stats = {
        name: words.totals(np.asarray(values)[words.ids])
        for name, values in vocab_stats.items()
    }
    stats |= {"n_words": words.counts} | _count_repeats(words) | _count_lines(texts)
    return pa.record_batch(
        [stats[name] for name in STATISTICS], schema=pa.schema(_STATISTIC_TYPES)
    )


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of 32-bit integers as dense codes, so that equal pairs share a code."""
    return pd.factorize(left.astype(np.int64) << 32 | right, size_hint=len(left))[0]


def _count_repeats(words: TokenizedTexts) -> dict[str, np.ndarray]:
    # Word codes are scoped to each text, so trigrams from different texts never match.
    codes = _factorize_pairs(words.owners, words.ids)
    frequencies = np.bincount(codes)[codes]
    n_top_word = np.zeros(len(words.counts), np.int64)
    np.maximum.at(n_top_word, words.owners, frequencies)

    starts = words.window_starts(3)
    is_repeated = frequencies > 1
    starts = starts[
        is_repeated[starts] & is_repeated[starts + 1] & is_repeated[starts + 2]
    ]
    trigrams = _factorize_pairs(
        _factorize_pairs(codes[starts], codes[starts + 1]), codes[starts + 2]
    )
    in_repeated_trigram = words.covered(starts[np.bincount(trigrams)[trigrams] > 1], 3)
    return {
        "n_top_word": n_top_word,
        "n_repeat_words": words.totals(in_repeated_trigram),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_rtrim_whitespace(line_lists.flatten())
    has_word = pc.greater(pc.binary_length(trimmed), 0)
    lines = line_lists.flatten().filter(has_word)
    trimmed = trimmed.filter(has_word)
    text_indices = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    line_codes = _factorize_pairs(
        text_indices, lines.dictionary_encode().indices.to_numpy()
    )
    is_unterminated = pc.equal(pc.utf8_rtrim(trimmed, ".!?:;\"')…”»。！？"), trimmed)
    indices_by_stat = {
        "n_lines": text_indices,
        "n_dup_lines": text_indices[pd.Index(line_codes).duplicated()],
        "n_open_lines": text_indices[np.asarray(is_unterminated)],
    }
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in indices_by_stat.items()
    }


def _compute_ratios(stats: pa.RecordBatch | pa.Table) -> np.ndarray:
    pairs = (
        (np.asarray(stats[num_col]), np.asarray(stats[denom_col]))
        for num_col, denom_col in _RATIO_DENOMINATORS.items()
    )
    return np.column_stack([num / np.maximum(denom, 1) for num, denom in pairs])


def _sample_by_hash(examples: DataFrame, n_rows: int, sample_rows: int) -> pa.Table:
    """Return the rows with the smallest hashes, filtering out unlikely rows before the sort."""
    hashed = examples.withColumn("draw", F.xxhash64("*") / 2.0**64 + 0.5)
    candidates = hashed.where(F.col("draw") * n_rows < 2 * sample_rows)
    return candidates.orderBy("draw").limit(sample_rows).toArrow()


def _calibrate_threshold(
    examples: DataFrame, forest: IsolationForest, max_clean_loss: float
) -> float:
    """Return the median of the optimal thresholds, using a histogram of all examples' scores."""
    schema = pa.schema({"is_clean": pa.bool_(), "step": pa.int64()})

    def score_examples(batches: Batches) -> Batches:
        for batch in batches:
            bins = np.ceil(
                forest.scores(_compute_ratios(batch)) * SCORE_HISTOGRAM_BINS
            ).astype(np.int64)
            yield pa.record_batch([batch["is_clean"], bins], schema=schema)

    histogram = np.zeros((2, SCORE_HISTOGRAM_BINS + 1), np.int64)
    scored = map_batches(examples, score_examples, schema)
    for is_clean, bin_index, count in (
        scored.groupBy("is_clean", "step").count().collect()
    ):
        histogram[int(is_clean), bin_index] = count
    if not histogram.any(axis=1).all():
        return 1.0
    bad_kept, clean_kept = histogram.cumsum(axis=1)
    clean_rejected = clean_kept[-1] - clean_kept
    within_loss_limit = clean_rejected <= max_clean_loss * clean_kept[-1]
    n_errors = np.where(within_loss_limit, clean_rejected + bad_kept, np.inf)
    best_bins = np.flatnonzero(n_errors == n_errors.min())
    return float(best_bins[len(best_bins) // 2] / SCORE_HISTOGRAM_BINS)
