from __future__ import annotations

import numpy as np
import pytest

from framevec.llm.blocks import DocumentBlocks
from framevec.llm.count_min import CountMinSketch
from framevec.llm.substrings import remove_repeated_passages
from framevec.llm.words import TokenizedTexts
from tests.llm import plain
from tests.llm.corpus import to_multiset, make_documents_df, make_edge_case_rows


@pytest.mark.parametrize(
    "length, options",
    [
        (20, {}),
        (3, {"block_bytes": 1}),
        (1, {"block_bytes": 3000}),
        (
            20,
            {
                "block_bytes": 3000,
                "sketch": CountMinSketch(n_shards=3, width=2, depth=1),
            },
        ),
    ],
)
def test_deduplicates_passages_keeping_first_occurrence(spark, length, options):
    rows = make_edge_case_rows()
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, **options
    )
    assert to_multiset(deduped_df.drop("removed")) == to_multiset(
        plain.remove_repeated_spans(rows, length)
    )


def test_removed_ranges_are_word_offsets_within_each_document(spark):
    rows = [(1, "a b c d"), (2, "x a b y z c d"), (3, "a b c"), (4, None)]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows).coalesce(1), window_words=2
    )
    ranges = {
        row.doc_id: [tuple(span) for span in row.removed]
        for row in deduped_df.collect()
    }
    assert ranges == {1: [], 2: [(1, 3), (5, 7)], 3: [(0, 3)], 4: []}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_later_passes_shuffle_lookup_results_but_not_document_text(spark):
    deduped_df = remove_repeated_passages(make_documents_df(spark, [(1, "a b c")]))
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_sketch_identifies_nearly_all_singleton_words(spark):
    rows = [
        (doc_id, " ".join(f"w{doc_id}-{n}" for n in range(1000)))
        for doc_id in range(50)
    ]
    blocks = DocumentBlocks(make_documents_df(spark, rows), block_bytes=20_000)
    estimates_df = CountMinSketch.sized_for(blocks.n_words, min_shards=4).estimate(
        blocks,
        lambda block: np.unique(
            TokenizedTexts(block["text"]).hashes()[0], return_counts=True
        ),
    )
    count_levels = b"".join(row.answer for row in estimates_df.collect())
    assert len(count_levels) == 50_000 and count_levels.count(0) > 49_000
