from __future__ import annotations

import random

import pytest

from framevec.errors import ConfigError
from framevec.llm import bridges
from framevec.llm.components import connected_components
from framevec.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm import plain
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize(
    "length, percent, options",
    [
        (4, 85, {}),
        (5, 80, {"group_sets": 3, "block_bytes": 4000}),
        (1, 40, {"group_sets": 1}),
    ],
)
def test_join_matches_all_pairs_reference(spark, length, percent, options):
    rows = make_edge_case_rows()
    docs_df = make_documents_df(spark, rows)
    joined_df = jaccard_join(
        docs_df, length, percent / 100, count_links=True, **options
    )
    assert to_multiset(joined_df) == to_multiset(
        plain.jaccard_join(rows, length, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    shared_words = [f"w{i}" for i in range(20)]
    rows = [
        (1, " ".join(shared_words)),
        (2, " ".join(shared_words[:17])),
        (3, " ".join(shared_words[4:])),
    ]
    joined_df = jaccard_join(
        make_documents_df(spark, rows), 1, similarity=0.85, count_links=True
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)]
    )


def test_finds_all_edges_in_large_cluster_and_long_chain(spark, monkeypatch):
    monkeypatch.setattr(bridges, "VISITS_PER_TASK", 2)
    rng = random.Random(3)
    original = generate_text(rng, 120)
    chain = [generate_text(rng, 80)]
    for _ in range(50):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = chain + [
        apply_random_edits(rng, original, rng.randrange(3)) for _ in range(150)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    joined_df = jaccard_join(
        make_documents_df(spark, rows), group_sets=8, count_links=True
    )
    assert to_multiset(joined_df) == to_multiset(plain.jaccard_join(rows, 5, 80))


@pytest.mark.parametrize("with_blank_form", [False, True])
def test_templated_form_matches_depend_on_unique_word_count(spark, with_blank_form):
    def make_form(name: str, form_id: int, n_unique: int) -> str:
        unique_words = [f"{name}{form_id}-{n}" for n in range(n_unique)]
        return " ".join([f"{name}{n}" for n in range(44)] + unique_words)

    texts = [
        make_form(name, n, n_unique)
        for name, n_unique in (("short", 2), ("long", 8))
        for n in range(40)
    ]
    rows = list(enumerate(texts + [make_form("long", 0, 0)] * with_blank_form))
    joined_rows = jaccard_join(
        make_documents_df(spark, rows), count_links=True
    ).collect()
    assert to_multiset(joined_rows) == to_multiset(plain.jaccard_join(rows, 5, 80))
    assert len({row.component_id for row in joined_rows}) == (
        2 if with_blank_form else 41
    )
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows), group_sets=1)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        {(row.component_id,) for row in joined_rows}
    )


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    rows = list(dict.fromkeys(make_edge_case_rows()))
    docs_df = make_documents_df(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs_df)
    labels = dict(
        zip(rows, plain.find_connected_components([text for _, text in rows], 5, 80)[1])
    )
    min_ids = dict(zip(rows, (row[2] for row in plain.jaccard_join(rows, 5, 80))))
    deduped_rows = [tuple(row[:2]) for row in deduped_df.collect()]
    assert deduped_df.columns == docs_df.columns
    assert sorted(labels[row] for row in deduped_rows) == sorted(set(labels.values()))
    assert all(row[0] == min_ids[row] for row in deduped_rows)


@pytest.mark.parametrize(
    "length, percent, group_sets", [(5, 80, 4), (1, 60, 1), (1, 70, 3)]
)
def test_skipping_intra_component_edges_preserves_components(
    spark, length, percent, group_sets
):
    rng = random.Random(percent)
    original = generate_text(rng, 120)
    chain = [generate_text(rng, 80)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    near_duplicates = [
        apply_random_edits(rng, original, rng.randrange(1, 4)) for _ in range(100)
    ]
    # Use a small vocabulary so that many small components share the same tokens.
    overlapping_texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(5, 7)))
        for _ in range(120)
    ]
    texts = chain + near_duplicates + overlapping_texts
    rows = list(enumerate(rng.sample(texts, len(texts))))
    joined_df = jaccard_join(
        make_documents_df(spark, rows), length, percent / 100, group_sets
    )
    assert to_multiset(joined_df) == to_multiset(
        row[:3] for row in plain.jaccard_join(rows, length, percent)
    )


@pytest.fixture
def n_visits(monkeypatch) -> list[int]:
    original_open_groups = bridges._open_groups
    probe_counts = []

    def count_probes(groups, candidates_df, threshold):
        probe_counts.append(candidates_df.select("origin", "group").distinct().count())
        return original_open_groups(groups, candidates_df, threshold)

    monkeypatch.setattr(bridges, "_open_groups", count_probes)
    return probe_counts


def test_documents_just_below_threshold_need_no_group_probes(spark, n_visits):
    template = [f"w{i}" for i in range(84)]
    forms = [
        " ".join([*template, *(f"{form_id}-{n}" for n in range(11))])
        for form_id in range(100)
    ]
    rows = list(enumerate(forms * 2))
    joined_df = jaccard_join(make_documents_df(spark, rows), group_sets=2)
    assert to_multiset(joined_df) == to_multiset(
        (doc_id, 91, doc_id % 100) for doc_id, _ in rows
    )
    assert not sum(n_visits)


def test_group_probes_scale_linearly_for_star_shaped_cluster(spark, n_visits):
    rng = random.Random(5)
    n_copies = 600
    group_sets = 4
    original = generate_text(rng, 110)
    rows = list(
        enumerate(
            [*(apply_random_edits(rng, original, 2) for _ in range(n_copies)), original]
        )
    )
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows), group_sets=group_sets
    )
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(n_visits) < 2 * n_copies / group_sets


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ConfigError):
        jaccard_join(make_documents_df(spark, []), similarity=0)


def test_connected_components_of_shuffled_path_and_star_with_high_id_hub(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (700, 700),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected_star = [(node, 500) for node in [*range(501, 600), 999]]
    assert to_multiset(components_df) == to_multiset(
        [*((node, 0) for node in range(1, 100)), *expected_star]
    )
