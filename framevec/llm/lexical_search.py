"""BM25 ranked search in fixed-point arithmetic, scoring each distinct bag of words once.

1. A single pass reduces each document to a *bag of words*: its frequency of each query term.
2. Documents with the same bag and length factor get the same score for every query item. They are
   grouped by a hash of both, compared byte by byte, and deduplicated into one *equivalence class*.
   Duplicates, and documents that differ only in non-query terms, therefore add no scoring cost.
3. Each task scores its classes against all items and keeps the top k.
4. Those classes are exploded back to their documents, in ascending id order.

Document text is never shuffled, and only the top-k pairs of each batch are materialised as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framevec.batches import Batches, map_batches, to_binary
from framevec.errors import ConfigError
from framevec.llm.columns import sanitize_text
from framevec.llm.slices import (
    SLICE_BYTES,
    SMALL_BATCH_CONF,
    release_memory,
    slice_texts,
)
from framevec.llm.steps import checkpoint_and_cleanup
from framevec.llm.terms import in_search_term, tokenize_terms
from framevec.llm.words import lengths_to_offsets
from framevec.operators.skew import add_running_aggregates
from framevec.session import cut_and_measure, settings

# Bytes of text per broadcast page of items. Each page requires one scan of the documents.
PAGE_BYTES = 8 << 20
_ITEM_OVERHEAD_BYTES = 64
# A term gets a dense score vector if it occurs in at least one in this many classes of a batch.
_COMMON_TERM_DIVISOR = 8

# A bag of words is an array of these entries, sorted by term id.
_BAG_ENTRY_DTYPE = np.dtype([("term", "<i4"), ("tf", "<i4")])
_BAG_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_terms": pa.int64(), "bag": pa.binary()}
)
_DOC_FREQUENCY_SCHEMA = pa.schema({"term": pa.int64(), "df": pa.int64()})
_TOP_K_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.int64(),
        "ids": pa.list_(pa.int64()),
    }
)


class _ItemPage(NamedTuple):
    """A page of query items: their ids, their bags of words, and the IDF weight of each term."""

    ids: pa.Array
    bags: list[np.ndarray]
    weights: np.ndarray


def rank_documents(
    docs: DataFrame, items: DataFrame, limit: int = 20, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Return the top ``limit`` documents for each query in ``items`` (``item_id``, ``text``).

    Terms are runs of ASCII letters, digits and non-ASCII code points, with A-Z lower-cased. Let N
    be the number of documents with at least one term, and L their total term count. A term with
    document frequency df has weight ``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and a document of
    n terms has length factor ``m = 75 + (25 n N) div L``. Each query term, including repeats, that
    occurs tf times in the document adds ``w * ((10^9 tf) div (1000 tf + 12 m))`` to the score. This
    is BM25 with k1 = 1.2 and b = 0.25, in integers so that summation order cannot affect ranks.

    The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``, for positive scores
    only. Ties are broken by ascending ``doc_id``, nulls last. Null or empty text has no terms and
    never matches. Duplicate rows and ids are treated as separate documents or items, and ids may be
    null. Text is never truncated. Other columns are ignored, and the result is empty if either
    input is empty. ``page_bytes`` affects performance only, not the result.
    """
    if limit < 1 or page_bytes < 1:
        raise ConfigError("a search needs a positive limit and page size")
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    with settings(docs.sparkSession, SMALL_BATCH_CONF):
        ranked = [
            _search_page(texts, page, limit)
            for page in _paginate_items(items, page_bytes)
        ]
    return reduce(DataFrame.union, ranked)


def _paginate_items(items: DataFrame, page_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more pages of items, each exceeding ``page_bytes`` by at most its last item."""
    rows = items.select(F.col("item_id").cast("bigint"), sanitize_text().alias("text"))
    size = F.octet_length("text").cast("bigint") + _ITEM_OVERHEAD_BYTES
    rows, metrics = cut_and_measure(
        rows.withColumns({"queue": F.lit(0), "place": F.monotonically_increasing_id()}),
        n_bytes=F.zeroifnull(F.sum(size)),
    )
    if metrics["n_bytes"] <= page_bytes:
        yield rows.toArrow()
        return
    with_offsets = add_running_aggregates(rows, "queue", ["place"], {"end": size})
    for start in range(0, metrics["n_bytes"], page_bytes):
        page = with_offsets.where(
            (F.col("end") - size).between(start, start + page_bytes - 1)
        ).toArrow()
        if len(page):
            yield page


def _search_page(texts: DataFrame, page: pa.Table, limit: int) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    terms, n_terms = tokenize_terms(page["text"].combine_chunks(), in_search_term)
    vocabulary = terms.unique()
    entries, sizes = _count_terms(terms, n_terms, vocabulary)

    vocabulary_bc = sc.broadcast(vocabulary)
    bags, corpus_stats = cut_and_measure(
        map_batches(texts, partial(_build_bags_of_words, vocabulary_bc), _BAG_SCHEMA),
        n_docs=F.count_if(F.col("n_terms") > 0),
        n_terms=F.sum("n_terms"),
    )
    bags = bags.where("length(bag) > 0")
    weights = _compute_term_weights(bags, len(vocabulary), corpus_stats["n_docs"])
    item_bags = np.split(entries, np.cumsum(sizes))[:-1]
    items_bc = sc.broadcast(
        _ItemPage(page["item_id"].combine_chunks(), item_bags, weights)
    )

    length_factor = f"75 + (25BD * n_terms * {corpus_stats['n_docs']}) div {corpus_stats['n_terms'] or 1} AS m"
    classes = group_identical_bags(
        bags.selectExpr("doc_id", "bag", length_factor), limit
    )
    candidates = map_batches(
        classes, partial(_score_classes, items_bc, limit), _TOP_K_SCHEMA
    )
    rank_window = Window.partitionBy("item").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked = checkpoint_and_cleanup(
        candidates.withColumn("doc_id", F.explode("ids"))
        .select(
            "item_id", F.row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .where(F.col("rank") <= limit)
    )
    vocabulary_bc.unpersist()
    items_bc.unpersist()
    return ranked


def group_identical_bags(bags: DataFrame, limit: int) -> DataFrame:
    """Return one row per distinct ``bag`` and ``m``, with its ``limit`` lowest ``ids``, ascending.

    The remaining documents lose the tie-break and can never be in a result. Spark applies the limit
    on both sides of the shuffle, so each task shuffles at most ``limit`` rows per class.
    """
    group_keys = "digest", "m", "bag"
    id_window = Window.partitionBy(*group_keys).orderBy(F.asc_nulls_last("doc_id"))
    return (
        bags.withColumn("digest", F.xxhash64("m", "bag"))
        .withColumn("place", F.row_number().over(id_window))
        .where(F.col("place") <= limit)
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "doc_id")))["doc_id"].alias(
                "ids"
            )
        )
        .drop("digest")
    )


def _count_terms(
    terms: pa.Array, n_terms: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bags of words of consecutive texts, and the entry count of each."""
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    text_keys = np.repeat(np.arange(len(n_terms)) << 32, n_terms)
    pairs, counts = np.unique((text_keys | term_ids)[term_ids >= 0], return_counts=True)
    entries = np.empty(len(pairs), _BAG_ENTRY_DTYPE)
    entries["term"], entries["tf"] = pairs & 0xFFFFFFFF, counts
    return entries, np.bincount(pairs >> 32, minlength=len(n_terms))


def _build_bags_of_words(vocabulary: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_texts(batch["text"], SLICE_BYTES):
            terms, n_terms = tokenize_terms(batch["text"][row_slice], in_search_term)
            entries, sizes = _count_terms(terms, n_terms, vocabulary.value)
            bags = to_binary(entries.view(np.uint8), sizes * _BAG_ENTRY_DTYPE.itemsize)
            yield pa.record_batch(
                [batch["doc_id"][row_slice], n_terms, bags], schema=_BAG_SCHEMA
            )
    release_memory()


def _decode_bags(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    entries = np.frombuffer(b"".join(bags.to_pylist()), _BAG_ENTRY_DTYPE)
    return entries, pc.binary_length(bags).to_numpy() // _BAG_ENTRY_DTYPE.itemsize


def _compute_term_weights(bags: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """Compute the IDF weight of each term in the page from its document frequency."""

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(n_terms, np.int64)
        for batch in batches:
            doc_freqs += np.bincount(
                _decode_bags(batch["bag"])[0]["term"], minlength=n_terms
            )
        yield pa.record_batch(
            [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]],
            schema=_DOC_FREQUENCY_SCHEMA,
        )

    weights = np.zeros(n_terms, np.int64)
    totals = (
        map_batches(bags.select("bag"), count_doc_freqs, _DOC_FREQUENCY_SCHEMA)
        .groupBy("term")
        .sum("df")
    )
    for term, doc_freq in totals.collect():
        weights[term] = math.floor(
            1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
        )
    return weights


def _score_classes(page: Broadcast, limit: int, batches: Batches) -> Batches:
    """Yield the top ``limit`` classes per item and batch, pruned by the task's running threshold.

    Pruning is safe because, with ties broken by each class's first id, a document in an item's top
    results has fewer than ``limit`` classes ranked ahead of its own.
    """
    items: _ItemPage = page.value
    min_scores = np.ones(len(items.bags), np.int64)
    for batch in batches:
        batch = batch.take(pc.sort_indices(pc.list_element(batch["ids"], 0)))
        top_k = []
        for item_idx, scores in enumerate(_iter_item_scores(items, batch)):
            rows = np.flatnonzero(scores >= min_scores[item_idx])
            if len(rows) >= limit:
                min_scores[item_idx] = np.partition(scores[rows], -limit)[-limit]
                rows = rows[scores[rows] >= min_scores[item_idx]]
            rows = rows[np.argsort(-scores[rows], kind="stable")[:limit]]
            top_k.append((np.full(len(rows), item_idx), scores[rows], rows))
        item_indices, scores, rows = map(np.concatenate, zip(*top_k))
        columns = [
            item_indices,
            items.ids.take(item_indices),
            scores,
            batch["ids"].take(rows),
        ]
        yield pa.record_batch(columns, schema=_TOP_K_SCHEMA)


def _iter_item_scores(
    items: _ItemPage, classes: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield each item's scores for a batch of classes, accumulated one term at a time."""
    postings = _build_postings(items.weights, classes)
    for bag in items.bags:
        scores = np.zeros(len(classes), np.int64)
        for term, query_tf in bag.tolist():
            if term in postings:
                rows, term_scores = postings[term]
                scores[rows] += term_scores if query_tf == 1 else query_tf * term_scores
        yield scores


def _build_postings(weights: np.ndarray, classes: pa.RecordBatch) -> dict[int, tuple]:
    """Build a batch's inverted index, mapping each term to its classes and score contributions.

    Common terms also occur in most items, so they dominate the cost. Their scores are expanded once
    into dense vectors, which are much faster to add than scattered rows.
    """
    entries, sizes = _decode_bags(classes["bag"])
    term_order = np.argsort(entries["term"], kind="stable")
    terms = entries["term"][term_order]
    tf = entries["tf"][term_order].astype(np.int64)
    rows = np.repeat(np.arange(len(classes)), sizes)[term_order]
    term_scores = weights[terms] * (
        10**9 * tf // (1000 * tf + 12 * classes["m"].to_numpy()[rows])
    )
    unique_terms, n_postings = np.unique(terms, return_counts=True)
    postings = {}
    for term, (start, stop) in zip(
        unique_terms.tolist(), pairwise(lengths_to_offsets(n_postings).tolist())
    ):
        if (stop - start) * _COMMON_TERM_DIVISOR < len(classes):
            postings[term] = rows[start:stop], term_scores[start:stop]
        else:
            dense_scores = np.zeros(len(classes), np.int64)
            dense_scores[rows[start:stop]] = term_scores[start:stop]
            postings[term] = slice(None), dense_scores
    return postings
