"""All hosts and URLs in these tests are synthetic."""

from __future__ import annotations

import random

import pytest

from framevec.llm import recipe
from framevec.llm.urls import Rule, TreeSettings, filter_urls, label_by_words
from tests.llm import plain
from tests.llm.corpus import to_multiset, with_conflicting_columns
from tests.support.compare import assert_rows_equal


def judge(spark, urls, labels=(), rules=()):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    labels_df = spark.createDataFrame(list(labels), "url string, is_bad boolean")
    return filter_urls(pages_df, labels_df, rules)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://org?a=/es/", "org", "", None, "allow"),
        (
            "http://A.Example.ORG/es/1#x",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "x://example.org/en/17?u=y://z/",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://tie/", "tie", "/", "tie/", "block"),
        (
            "http://a.com/fr" + "/x" * 5000,
            "a.com",
            "/fr" + "/x" * 5000,
            "com/fr/",
            "allow",
        ),
    ]
    rules = [*recipe.URL_RULES, Rule("allow", "tie"), Rule("block", "tie")]
    classified_df = judge(spark, [case[0] for case in cases], [(None, None)], rules)
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(cases)
    assert to_multiset(classified_df.select("route", "row").distinct()) == to_multiset(
        [("mine", "mine")]
    )


def test_templates_learned_from_noisy_labels_classify_unseen_urls(spark):
    rng = random.Random(2)
    sections = {
        "http://forum.test/user/{name}/posts/{n}": ("/user/*/posts/*", False),
        "http://forum.test/user/{name}/likes/{n}": ("/user/*/likes/*", True),
        "http://forum.test/wiki/{name}": ("/wiki/*", False),
        "http://forum.test/tag-{n}/{name}": ("/tag-{n}/*", True),
        "http://blog.test/tag-{n}/{name}": ("/*/*", False),
        "http://farm.test/{name}": ("/*", True),
    }

    def generate_urls(pattern: str, count: int) -> list[str]:
        names = ("".join(rng.choices("ghijklmnop", k=8)) for _ in range(count))
        return [pattern.format(name=name, n=rng.randrange(10**6)) for name in names]

    labels = [
        (url, is_bad != (rng.random() < 0.1))
        for pattern, (_, is_bad) in sections.items()
        for url in generate_urls(pattern, 600 if "wiki" in pattern else 100)
    ]
    labels += [("http://new.test/a", True), ("http://forum.test/rare", True)]
    expected = [
        (url, template, "block" if is_bad else "allow")
        for pattern, (template, is_bad) in sections.items()
        for url in generate_urls(pattern, 10)
    ]
    expected += [
        ("http://new.test/a", "/*", "allow"),
        ("http://forum.test/rare", "/*", "allow"),
        ("http://farm.test/deeper/than/seen", "/*/*/*", "block"),
        ("http://farm.test/about", "/*", "allow"),
    ]
    rules = [Rule("allow", "farm.test", "/about")]
    classified_df = judge(spark, [url for url, _, _ in expected], labels, rules)
    assert to_multiset(
        classified_df.select("url", "template", "verdict")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert judge(spark, []).collect() == []


@pytest.mark.parametrize("depth", [6, 3000])
def test_distinguishes_branches_at_any_depth(spark, depth):
    labels, expected = [], []
    for host, n_bad, n_clean in (("few.test", 20, 180), ("many.test", 180, 20)):
        for name, count, verdict in (
            ("ads", n_bad, "block"),
            ("news", n_clean, "allow"),
        ):
            section = f"http://{host}{'/x' * depth}/{name}"
            labels += [(f"{section}/{n}", name == "ads") for n in range(count)]
            expected.append((f"{section}/999", f"{'/*' * depth}/{name}/*", verdict))
    classified_df = judge(spark, [url for url, _, _ in expected], labels)
    assert to_multiset(
        classified_df.select("url", "template", "verdict")
    ) == to_multiset(expected)


def test_sparse_labels_do_not_block_urls_at_any_depth(spark):
    hosts = {
        f"http://{n}-{depth}.test": (n, depth)
        for n in (1, 2, 4)
        for depth in (1, 7, 500)
    }
    labels = [
        (host + "/a" * depth, True)
        for host, (n, depth) in hosts.items()
        for _ in range(n)
    ]
    urls = [
        host + name * depth
        for host, (_, depth) in hosts.items()
        for name in ("/a", "/docs")
    ]
    labels_df = spark.createDataFrame(labels, "url string, is_bad boolean")
    for settings in (TreeSettings(), TreeSettings(prior_pages=0.1)):
        classified_df = filter_urls(
            spark.createDataFrame(zip(urls), "url string"), labels_df, tree=settings
        )
        assert to_multiset(classified_df.select("verdict")) == {("allow",): len(urls)}


def test_merges_only_branches_with_similar_bad_rates(spark):
    bad_percentages = {"ads": 98, "bets": 100, "promo": 97, "chat": 55, "forum": 60}
    bad_percentages |= dict.fromkeys("ghijklmnopqrstu", 8) | dict.fromkeys("vwxyz", 22)
    labels = [
        (f"http://a.test/{name}/{n}", n < count)
        for name, count in bad_percentages.items()
        for n in range(100)
    ]
    classified_df = judge(
        spark, [f"http://a.test/{name}/" for name in bad_percentages], labels
    )
    assert to_multiset(classified_df.select("template", "verdict")) == {
        ("/ads|+2", "block"): 3,
        ("/chat|+1", "allow"): 2,
        ("/g|+14", "allow"): 15,
        ("/*", "allow"): 5,
    }


def test_weak_labels_block_only_sections_dominated_by_bad_words(spark):
    urls = [f"http://a.test/news/{'abc'[n % 3]}-{n}" for n in range(200)]
    urls += [
        f"http://a.test/offers/{n}?q={'Poker' if n % 10 else 'soap'}" for n in range(40)
    ]
    urls += ["http://a.test/news/casino-closed", "http://a.test/news/alphabets", None]
    pages_df = spark.createDataFrame(zip(urls), "url string")
    classified_df = filter_urls(
        pages_df, label_by_words(pages_df, recipe.BAD_URL_WORDS)
    )
    assert to_multiset(
        classified_df.where("verdict = 'block'").select("url")
    ) == to_multiset(zip(urls[200:240]))


def test_nested_branches_match_reference_tree(spark):
    rng = random.Random(3)
    pages = [("/x" * depth + "/ads", True) for depth in range(12) for _ in range(30)]
    pages += [("/x" * 14, False)] * 900
    for _ in range(300):
        path = "".join(rng.choices(["/x", "/y"], [6, 1], k=rng.randrange(20)))
        pages.append((path, rng.choice([True, False, None])))
    labels = [(f"http://deep.test{path}", is_bad) for path, is_bad in pages]
    urls = [url for url, _ in labels]
    expected = plain.classify_urls(urls, labels)
    classified_df = judge(spark, urls, labels).select(
        "url", "verdict", "template", "bad_share"
    )
    assert_rows_equal(classified_df, [(url, *expected[url][3:]) for url in urls])
    assert any(row[4] == "/x" * 11 + "/ads" for row in expected.values())
