"""URL filtering by rules and a learned tree of path templates, using only built-in functions.

Each host has a tree with one level per path segment. Numbers and long identifiers in a segment are
normalized to the wildcards ``{n}`` and ``{id}``. A branch keeps its own name only if its labels
differ significantly from those of its siblings; all others are merged into ``*``, along with their
subtrees. Significant branches that do not differ from each other are also merged: ``ads|+2`` means
``ads`` and two others. A branch's share of bad pages is smoothed towards that of the node it split
from, and a host's towards that of the whole corpus. Each label is therefore counted once, and a
small sample cannot block a template.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.files import escape_glob
from framevec.llm.columns import ascii_lower, unpack_row
from framevec.operators.skew import LookupTable
from framevec.session import cut_and_measure, cut_lineage, new_scratch_path

_NODE_KEY = ("host", "template")
_BRANCH_KEY = (*_NODE_KEY, "level", "segment")


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a lowercase host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ConfigError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the template tree.

    ``max_bad_share``: the smoothed share of bad pages above which a template is blocked.
    ``prior_pages``: the smoothing weight of the parent's share, as a pseudo-count of pages.
    ``min_z``: the minimum absolute z-score for a branch to be split from its siblings.
    ``min_labelled``: the minimum number of labelled pages to split a branch or block a template.
    """

    max_bad_share: float = 0.6
    prior_pages: float = 10.0
    min_z: float = 3.0
    min_labelled: int = 5


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))


def label_by_words(pages: DataFrame, bad_words: Sequence[str]) -> DataFrame:
    """Weakly label an unlabelled crawl: a ``url`` is bad if it contains one of ``bad_words``.

    Words are runs of letters, with A-Z lowercased, and a null URL gets a null label. The tree then
    blocks templates dominated by such URLs, and allows isolated matches.
    """
    words = F.split(ascii_lower(F.col("url")), "[^a-z]+")
    return pages.select(
        "url", F.exists(words, lambda word: word.isin(*bad_words)).alias("is_bad")
    )


def filter_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[Rule] = (),
    tree: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify the ``url`` of every page, given ``labelled`` rows of ``url`` and boolean ``is_bad``.

    Adds ``host``, ``path``, the longest matching ``rule`` or null, the ``template`` and its
    smoothed ``bad_share``, and the ``verdict``, which comes from the rule if one matches and from
    the template otherwise. Existing columns with these names are overwritten. Among rules of equal
    length, a block rule takes precedence.

    A null URL, or one without ``://``, has an empty host and path. Null labels are ignored, and
    without any labels only rules can block. Duplicate rows are all classified, and duplicate labels
    are all counted. URLs may have any length, and empty input gives an empty result.
    """
    routes = pages.select(
        *_route(), F.lit(None).cast("boolean").alias("is_bad")
    ).unionByName(labelled.select(*_route(), "is_bad"))
    templates = LookupTable(_build_template_trees(routes, tree), ["host", "route"])
    parsed_pages = pages.select(
        F.struct("*").alias("row"), url_path("url").alias("path"), *_route()
    )
    is_bad = (F.col("bad_share") > tree.max_bad_share) & (
        F.col("support") >= tree.min_labelled
    )
    template_verdict = F.when(is_bad, "block").otherwise("allow")
    matched = templates.join(parsed_pages).withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    return unpack_row(
        matched,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fitting.name"),
        template=F.col("template"),
        bad_share=F.col("bad_share"),
        verdict=F.coalesce("fitting.verdict", template_verdict),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow", rule.name)
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name:string,verdict:string>"),
    )


def _route() -> tuple[Column, Column]:
    """Return a URL's ``host`` and ``route``: the path with ids and numbers replaced by wildcards."""
    masked_path = F.regexp_replace(
        url_path("url"), "[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}"
    )
    return url_host("url").alias("host"), F.regexp_replace(
        masked_path, "[0-9]+", "{n}"
    ).alias("route")


def _build_template_trees(routes: DataFrame, tree: TreeSettings) -> DataFrame:
    """Return each distinct route's ``template``, ``bad_share`` and label count (``support``).

    Below a node, the tree is a single chain of ``*`` down to its split: the first level with a
    significant branch. Each iteration advances all routes past their next split, at any depth,
    until no splits remain. ``segments`` holds the remaining segments, or null for a finished route.
    """
    spark = routes.sparkSession
    segments = F.array_remove(F.split("route", "/"), "").alias("segments")
    route_counts = routes.groupBy("host", "route").agg(
        F.count("is_bad").alias("n"), F.count_if("is_bad").alias("n_bad")
    )
    active_routes, corpus_metrics = cut_and_measure(
        route_counts.select("*", segments),
        bad_share=F.try_divide(F.sum("n_bad"), F.sum("n")),
    )
    # Cap the prior so that blocking a host takes labels of its own, even if most labels are bad.
    prior = min(corpus_metrics["bad_share"] or 0.0, tree.max_bad_share / 2)
    active_routes = active_routes.selectExpr(
        "*", "'' AS template", f"{prior}D AS bad_share", "0L AS support"
    )
    finished = []
    while True:
        chain_counts = _aggregate_chain_counts(active_routes)
        significant = _find_significant_branches(active_routes, chain_counts, tree)
        splits = LookupTable(
            significant.groupBy(*_NODE_KEY).agg(F.min("level").alias("level")),
            _NODE_KEY,
        )
        split_branches = splits.join(
            significant.withColumnRenamed("level", "at")
        ).where("at = level")
        next_routes = _descend(
            active_routes,
            chain_counts,
            splits,
            _merge_similar_branches(split_branches, tree),
            tree,
        )
        if splits.is_empty:
            finished.append(next_routes)
            break
        # Round-trip through Parquet: a checkpoint would retain Spark's size estimate, whose number
        # of digits multiplies with every iteration.
        scratch_path = new_scratch_path(spark, "url-routes")
        next_routes.write.parquet(scratch_path)
        next_routes = spark.read.schema(next_routes.schema).parquet(
            escape_glob(scratch_path)
        )
        finished.append(next_routes.where("segments IS NULL"))
        active_routes = next_routes.where("segments IS NOT NULL")
    template = (
        F.when(F.col("template") == "", "/")
        .otherwise(F.col("template"))
        .alias("template")
    )
    all_routes = reduce(DataFrame.unionByName, finished)
    return all_routes.select("host", "route", template, "bad_share", "support")


def _aggregate_chain_counts(routes: DataFrame) -> LookupTable:
    """Count all labels (``node_n``) and bad labels (``node_bad``) at each node and level below it."""
    level = F.explode(F.sequence(F.lit(0), F.size("segments"))).alias("level")
    route_levels = routes.where("n > 0").select(*_NODE_KEY, "n", "n_bad", level)
    totals = route_levels.groupBy(*_NODE_KEY, "level").agg(
        F.sum("n").alias("node_n"), F.sum("n_bad").alias("node_bad")
    )
    levels = F.sort_array(
        F.collect_list(F.struct("level", "node_n", "node_bad"))
    ).alias("levels")
    chain_counts = totals.groupBy(*_NODE_KEY).agg(levels)
    return LookupTable(
        chain_counts.select(*_NODE_KEY, "levels.node_n", "levels.node_bad"), _NODE_KEY
    )


def _significance_sign(
    total_n: Column, total_bad: Column, tree: TreeSettings
) -> Column:
    """Return ``+`` if a branch is significantly worse than the rest, ``-`` if better, else null.

    Uses a two-proportion z-test. The totals include the branch itself.
    """
    n, pooled_share = F.col("n"), total_bad / total_n
    residual = F.col("n_bad") - n * pooled_share
    variance = n * pooled_share * (1 - pooled_share) * (1 - n / total_n)
    is_significant = (variance > 0) & (F.abs(residual) >= tree.min_z * F.sqrt(variance))
    return F.when(
        is_significant & (residual != 0), F.when(residual > 0, "+").otherwise("-")
    )


def _find_significant_branches(
    routes: DataFrame, chain_counts: LookupTable, tree: TreeSettings
) -> DataFrame:
    """Return the significant branches at any level of a node's chain, with their sign in ``kin``."""
    exploded_segments = F.posexplode("segments").alias("level", "segment")
    route_segments = routes.where("n > 0").select(
        *_NODE_KEY, "n", "n_bad", exploded_segments
    )
    branches = route_segments.groupBy(*_BRANCH_KEY).agg(
        F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")
    )
    sign = _significance_sign(
        F.get("node_n", "level"), F.get("node_bad", "level"), tree
    ).alias("kin")
    candidates = chain_counts.join(branches.where(F.col("n") >= tree.min_labelled))
    return cut_lineage(
        candidates.select(*_BRANCH_KEY, "n", "n_bad", sign).where("kin IS NOT NULL")
    )


def _merge_similar_branches(branches: DataFrame, tree: TreeSettings) -> LookupTable:
    """Assign a shared ``name`` to branches of a split that do not differ significantly.

    Each cluster (``kin``) is subdivided with the same z-test until no member differs significantly
    from the rest. Branches are only compared with their cluster's totals, never pairwise.
    """
    agg_exprs = (
        "sum(n) kin_n",
        "sum(n_bad) kin_bad",
        "min(segment) eldest",
        "count(*) - 1 n_others",
    )
    while True:
        clusters = LookupTable(
            branches.groupBy(*_NODE_KEY, "kin").agg(*map(F.expr, agg_exprs)),
            [*_NODE_KEY, "kin"],
        )
        sign = _significance_sign(F.col("kin_n"), F.col("kin_bad"), tree).alias("side")
        name = F.expr("concat_ws('|+', eldest, nullif(n_others, 0)) AS name")
        tested = clusters.join(branches).select(
            *_BRANCH_KEY, "n", "n_bad", "kin", sign, name
        )
        tested, metrics = cut_and_measure(tested, n_apart=F.count("side"))
        if not metrics["n_apart"]:
            return LookupTable(tested.select(*_BRANCH_KEY, "name"), _BRANCH_KEY)
        branches = tested.withColumn("kin", F.expr("concat(kin, coalesce(side, '='))"))


def _descend(
    routes: DataFrame,
    chain_counts: LookupTable,
    splits: LookupTable,
    branch_names: LookupTable,
    tree: TreeSettings,
) -> DataFrame:
    """Smooth each node's bad share once, and advance each route into its branch or to its end."""
    routes_at_split = splits.join(routes, "left").withColumn(
        "segment", F.get("segments", "level")
    )
    joined = chain_counts.join(branch_names.join(routes_at_split, "left"), "left")
    depth = F.least("level", F.size("segments"))
    has_next_segment = F.isnotnull("segment")
    n, n_bad = (
        F.zeroifnull(F.get(count_col, 0)) for count_col in ("node_n", "node_bad")
    )
    branch = F.when(has_next_segment, F.coalesce("name", F.lit("*")))
    updated_columns = {
        "template": F.concat_ws(
            "/", F.concat("template", F.repeat(F.lit("/*"), depth)), branch
        ),
        "bad_share": (n_bad + tree.prior_pages * F.col("bad_share"))
        / (n + tree.prior_pages),
        "support": n,
        "segments": F.when(
            has_next_segment, F.slice("segments", depth + 2, F.size("segments"))
        ),
    }
    return joined.withColumns(updated_columns).select(routes.columns)
