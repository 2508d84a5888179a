"""Route sets to candidate token groups to find cross-group links (bridges).

Two linked sets share one of their rarest tokens, so the token-group matrix of those tokens yields
every candidate group. The token must also be a *leading* token (``leads``) in one of the two
groups. This prunes boilerplate shared by many pages that fall just below the similarity threshold,
since its tokens do not lead in any group.

Results follow ``token_groups.BRIDGES_SCHEMA``.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from framevec.llm import token_groups
from framevec.llm.components import connected_components
from framevec.llm.steps import checkpoint_and_cleanup, skew_join
from framevec.operators.skew import LookupTable

# A group queried by more groups than this is salted across multiple tasks.
VISITS_PER_TASK = 32


def all_bridges(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Find and count every cross-group link exactly once."""
    entries_df = _explode_entries(groups)
    targets_df = entries_df.select("token", "leads", F.col("origin").alias("group"))
    return _open_groups(
        groups,
        _join_on_leading_tokens(entries_df, targets_df).where("origin < `group`"),
        threshold,
    )


def connecting_bridges(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Connect the same sets as :func:`all_bridges`, but skip links within a known component.

    Each set first probes one *hub* per rare token: the group of the set with the least unique
    text, which is most likely the original. This connects a large cluster of near-duplicates in
    linear time. Only the remaining sets then probe the token's other groups. Counts in the result
    only indicate that a set has a link.
    """
    entries_df = _explode_entries(groups)
    hub = F.max(F.struct("shared", "origin"))["origin"].alias("group")
    may_link = F.expr("count(*) > 1 AND any(leads) AS may_link")
    hubs_df = entries_df.groupBy("token").agg(hub, may_link).where("may_link")
    candidates_df = checkpoint_and_cleanup(
        skew_join(entries_df, hubs_df, "token").select(
            "token", "origin", "slots", "leads", "group"
        )
    )
    hub_bridges_df = _open_groups(
        groups, candidates_df.where("origin <> `group`"), threshold
    )
    roots_df = resolve_anchor_roots(hub_bridges_df)
    other_bridges_df = _open_groups(
        groups, _route_minority_sets(groups, candidates_df, roots_df), threshold
    )
    root_edges_df = roots_df.withColumnRenamed("root", "reached")
    counts_df = hub_bridges_df.where("set_id IS NOT NULL")
    return other_bridges_df.union(counts_df).unionByName(
        root_edges_df, allowMissingColumns=True
    )


def resolve_anchor_roots(bridges_df: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``anchor`` that is connected to a smaller anchor."""
    edges_df = bridges_df.where("set_id IS NULL").select("anchor", "reached")
    return connected_components(edges_df).withColumnRenamed("node", "anchor")


def _explode_entries(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("group").alias("origin"), F.inline("entries"))


def _join_on_leading_tokens(sources_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Join entries on tokens where ``leads`` is true on either side, generating no other pairs."""
    matching_leads = F.explode(F.expr("if(leads, array(true, false), array(true))"))
    return sources_df.join(
        targets_df.withColumn("leads", matching_leads).hint("merge"), ["token", "leads"]
    )


def _route_minority_sets(
    groups: DataFrame, candidates_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Route the *minority sets*: those outside the largest component containing their token.

    Of two sets in different components, at least one is a minority set. Each minority set therefore
    probes every group containing the token's largest component. Among groups that contain only
    minority sets, it probes those with a higher id than its own.
    """
    members_df = groups.select(
        F.col("group").alias("origin"),
        F.posexplode("members.anchor").alias("slot", "anchor"),
    )
    member_roots_df = members_df.join(roots_df.hint("merge"), "anchor", "left").select(
        "origin", "slot", F.coalesce("root", "anchor").alias("root")
    )
    component_slots_df = checkpoint_and_cleanup(
        candidates_df.select(
            "token", "origin", "leads", F.explode("slots").alias("slot")
        )
        .join(member_roots_df.hint("merge"), ["origin", "slot"])
        .groupBy("token", "origin", "leads", "root")
        .agg(F.collect_list("slot").alias("slots"))
    )
    sizes_df = component_slots_df.groupBy("token", "root").agg(
        F.sum(F.size("slots")).alias("n_sets")
    )
    largest_df = sizes_df.groupBy("token").agg(
        F.max(F.struct("n_sets", "root"))["root"].alias("largest")
    )
    is_minority = F.col("root") != F.col("largest")
    entries_df = checkpoint_and_cleanup(
        skew_join(component_slots_df, largest_df, "token")
        .groupBy("token", "origin", "leads")
        .agg(
            F.flatten(F.collect_list(F.when(is_minority, F.col("slots")))).alias(
                "slots"
            ),
            F.bool_or(~is_minority).alias("holds_largest"),
        )
    )
    minority_df = entries_df.where("size(slots) > 0").drop("holds_largest")
    targets_df = entries_df.select(
        "token", "leads", F.col("origin").alias("group"), "holds_largest"
    )
    return _join_on_leading_tokens(minority_df, targets_df).where(
        "origin < `group` OR (origin > `group` AND holds_largest)"
    )


def _open_groups(groups: DataFrame, met: DataFrame, threshold: Fraction) -> DataFrame:
    """Match each ``origin``'s ``slots`` against its candidate ``group``s in ``met``.

    Queries are batched into one row per (``origin``, ``group``) pair.
    """
    slots = F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    probes_df = checkpoint_and_cleanup(met.groupBy("origin", "group").agg(slots))
    sources_df = groups.select(F.col("group").alias("origin"), "members")
    queries = F.transform("slots", lambda slot: F.col("members")[slot]).alias("queries")
    queries_df = probes_df.join(sources_df.hint("merge"), "origin").select(
        "origin", "group", queries
    )

    salt_counts_df = probes_df.groupBy("group").agg(
        F.ceil(F.count("*") / VISITS_PER_TASK).alias("n_salts")
    )
    skewed_groups = LookupTable(salt_counts_df.where("n_salts > 1"), ["group"])
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_df = skewed_groups.join(queries_df, "left").withColumn(
        "salt", F.pmod(F.xxhash64("origin"), n_salts)
    )
    replicated_df = skewed_groups.join(groups.drop("entries"), "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )

    def match_queries(group_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return token_groups.match_group_queries(threshold, group_table, query_table)

    cogrouped = replicated_df.groupBy("group", "salt").cogroup(
        salted_df.groupBy("group", "salt")
    )
    return checkpoint_and_cleanup(
        cogrouped.applyInArrow(
            match_queries, from_arrow_schema(token_groups.BRIDGES_SCHEMA)
        )
    )
