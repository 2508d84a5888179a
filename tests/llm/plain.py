"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import tiktoken


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ngrams(items: list, length: int) -> list[tuple]:
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": dict(vocabulary.ranks)}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def paragraphs(text: str | None) -> set[str]:
    return {line for line in (text or "").split("\n") if words(line)}


def likeness(old: str | None, new: str | None) -> float:
    intersection = paragraphs(old) & paragraphs(new)
    union = paragraphs(old) | paragraphs(new)
    return len(intersection) / len(union) if union else 1.0


def find_connected_components(
    texts: list, shingle_size: int, threshold_pct: int
) -> tuple[list[set], list[int], list[int]]:
    """Return each text's shingle set, component label and degree in the similarity graph."""
    tokenized = [words(lower(text)) for text in texts]
    shingles = [
        set(ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()
        for tokens in tokenized
    ]
    labels, degrees = list(range(len(shingles))), [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return shingles, labels, degrees


def jaccard_join(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles, labels, degrees = find_connected_components(
        [text for _, text in rows], shingle_size, threshold_pct
    )
    ids = [doc_id for doc_id, _ in rows]
    id_labels = sorted(
        (doc_id, label) for doc_id, label in zip(ids, labels) if doc_id is not None
    )
    min_id_by_label = {label: doc_id for doc_id, label in reversed(id_labels)}
    return list(zip(ids, map(len, shingles), map(min_id_by_label.get, labels), degrees))


def remove_repeated_spans(rows: list[tuple], window_size: int) -> list[tuple]:
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, words(text))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, _, tokens in ranked:
        for window in ngrams(tokens, window_size):
            min_ranks[window] = min(rank, min_ranks.get(window, rank))
    results = []
    for rank, doc_id, tokens in ranked:
        seen, removed = set(), set()
        for i, window in enumerate(ngrams(tokens, window_size)):
            if min_ranks[window] < rank or window in seen:
                removed.update(range(i, i + window_size))
            seen.add(window)
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        results.append((doc_id, len(tokens), len(removed), deduped_text))
    return results


def detect_licenses_baseline(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    matches = [
        (i, labels[" ".join(ngram)])
        for length in (2, 3)
        for i, ngram in enumerate(ngrams(tokens, length))
        if " ".join(ngram) in labels
    ]
    positions = [i for i, _ in matches]
    names = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        names,
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def detect_secrets_baseline(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignments = re.finditer(
        key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lower(text)
    )
    findings = [
        ("assign", *match.span()) for match in assignments if len(match[2]) >= 6
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 20),
        ("hex", "[0-9a-f]+", 24),
    ):
        matches = re.finditer(pattern, text or "")
        findings += [
            (kind, *match.span()) for match in matches if len(match[0]) >= min_length
        ]
    return sorted(findings, key=lambda finding: finding[1])


def quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    starts = [i for i, trigram in enumerate(ngrams(tokens, 3)) if counts[trigram] > 1]
    n_repeated = len({start + offset for start in starts for offset in range(3)})
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens),
    )


def compute_mix_targets(
    sizes: dict, budget: Fraction = Fraction(3, 2), max_epochs: int = 2
) -> dict:
    """Return the target word count per source, cycling through the weights 3, 1 and 2."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets, remaining = {}, budget * sum(sizes.values())
    while weights:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if shares[name] > max_epochs * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: float(share) for name, share in shares.items()}
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def search_terms(text: str | None) -> list[str]:
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower().decode() for term in terms]


def rank_documents(docs: list[tuple], items: list[tuple], limit: int) -> list[tuple]:
    bags = [
        (doc_id, bag) for doc_id, text in docs if (bag := Counter(search_terms(text)))
    ]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    n_docs = len(bags)
    n_terms = sum(bag.total() for _, bag in bags)
    ranked = []
    for item_id, text in items:
        terms, scored = search_terms(text), []
        idf_weights = [
            int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term in terms
        ]
        for doc_id, bag in bags:
            length_norm = 75 + 25 * bag.total() * n_docs // n_terms
            tf_weights = (
                10**9 * bag[term] // (1000 * bag[term] + 12 * length_norm)
                for term in terms
            )
            if score := math.sumprod(idf_weights, tf_weights):
                scored.append((doc_id, score))
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        ranked += ((item_id, rank, *hit) for rank, hit in enumerate(scored[:limit], 1))
    return ranked


def find_nearest_neighbours(
    vectors: list[tuple], queries: list[tuple], limit: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        candidates = sorted(
            (math.dist(query, vector), i) for i, vector in vectors if i != query_id
        )
        neighbours += (
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(candidates[:limit], 1)
        )
    return neighbours


def letter_runs(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def are_one_edit_apart(a: str, b: str) -> bool:
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] in (b, b[1:]) or a == b[1:])


def group_spellings(counts: dict[str, int]) -> list[tuple]:
    parents, n_neighbours = {}, {}
    for word, n in counts.items():
        neighbours = [other for other in counts if are_one_edit_apart(word, other)]
        best = min(neighbours, key=lambda w: (-counts[w], w), default=None)
        parents[word], n_neighbours[word] = (
            best if neighbours and counts[best] >= 2 * n else None
        ), len(neighbours)

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (w, parents[w], find_root(w), n, n_neighbours[w], counts.get(parents[w]))
        for w, n in counts.items()
    ]


def _deviation_sign(labels: list[bool], all_labels: list[bool]) -> int:
    if len(labels) < 5:
        return 0
    pooled_rate = sum(all_labels) / len(all_labels)
    std_error = (
        len(labels)
        * pooled_rate
        * (1 - pooled_rate)
        * (1 - len(labels) / len(all_labels))
    ) ** 0.5
    deviation = sum(labels) - len(labels) * pooled_rate
    return (
        (1 if deviation > 0 else -1)
        if std_error > 0 and abs(deviation) >= 3 * std_error
        else 0
    )


def _group_similar_branches(branches: dict[str, list[bool]]) -> list[list[str]]:
    all_labels = sum(branches.values(), [])
    signs = {
        name: _deviation_sign(labels, all_labels) for name, labels in branches.items()
    }
    if not any(signs.values()):
        return [sorted(branches)] if branches else []
    groups = (
        {name: branches[name] for name in branches if signs[name] == sign}
        for sign in (-1, 0, 1)
    )
    return [names for group in groups for names in _group_similar_branches(group)]


def build_url_tree(pages: list[tuple], bad_rate: float, template="", support=None):
    """Yield (key, template, bad rate, support) for each (key, segments, label) page of one host."""
    labels = [is_bad for *_, is_bad in pages if is_bad is not None]
    if support is None:
        bad_rate, support = (sum(labels) + 10 * bad_rate) / (len(labels) + 10), len(
            labels
        )
    yield from (
        (key, template or "/", bad_rate, support)
        for key, segments, _ in pages
        if not segments
    )
    branches = defaultdict(list)
    names = {}
    children = defaultdict(list)
    for _, segments, is_bad in pages:
        if segments and is_bad is not None:
            branches[segments[0]].append(is_bad)
    for sign in (-1, 1):
        for group in _group_similar_branches(
            {
                segment: sample
                for segment, sample in branches.items()
                if _deviation_sign(sample, labels) == sign
            }
        ):
            names |= dict.fromkeys(
                group, f"{group[0]}|+{len(group) - 1}" if group[1:] else group[0]
            )
    for key, segments, is_bad in pages:
        if segments:
            children[names.get(segments[0], "*")].append((key, segments[1:], is_bad))
    for name, child in children.items():
        yield from build_url_tree(
            child, bad_rate, f"{template}/{name}", None if names else support
        )


def classify_urls(
    urls: list[str | None], labelled: list[tuple], rules=()
) -> dict[str | None, tuple]:
    """Map each URL to its host, path, matching rule, verdict, template and bad-page rate."""
    pages_by_host = defaultdict(list)
    paths = {}
    results = {}
    for url, is_bad in [*((url, None) for url in urls), *labelled]:
        host, slash, raw_path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        route = re.sub(
            "[0-9]+", "{n}", re.sub("[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}", raw_path)
        )
        segments = [segment for segment in route.split("/") if segment]
        pages_by_host[re.sub("[A-Z]", lambda match: match[0].lower(), host)].append(
            (url, segments, is_bad)
        )
        paths[url] = slash + raw_path
    labels = [is_bad for _, is_bad in labelled if is_bad is not None]
    for host, pages in pages_by_host.items():
        for url, template, bad_rate, support in build_url_tree(
            pages, min(0.3, sum(labels) / (len(labels) or 1))
        ):
            matching_rules = [
                (len(r.host + r.path), r.verdict, r.host + r.path)
                for r in rules
                if f".{host}".endswith(f".{r.host}") and paths[url].startswith(r.path)
            ]
            prediction = (
                0,
                "block" if bad_rate > 0.6 and support >= 5 else "allow",
                None,
            )
            _, verdict, rule = max(matching_rules, default=prediction)
            results[url] = host, paths[url], rule, verdict, template, bad_rate
    return results
