"""Curriculum-based data mixing with time-varying source weights, using only built-in functions.

A source's *schedule* is its weight at evenly spaced times from the start (0) to the end (1) of
training, linearly interpolated. Its integral determines how many words the source contributes, and
the integral up to a given time how many are due by then. Each source's documents are shuffled, and
a document's *position* is the time at which the cumulative demand reaches its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.errors import ConfigError
from framevec.llm.columns import WORD_PATTERN, hash_columns, unpack_row, sanitize_text
from framevec.operators.skew import LookupTable, add_running_aggregates
from framevec.session import cut_and_measure


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources in ``docs``, by code point, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("*", "0 AS mix", "isnull(source) AS last")
    )
    ranked = add_running_aggregates(
        sources, "mix", ["last", "source"], {"rank": F.lit(1)}
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_idx = ((F.col("rank") - 1) % len(schedules)).cast("int")
    return ranked.select("source", schedule_array[schedule_idx].alias("schedule"))


class Curriculum:
    """A sampling plan that determines which documents a training run reads, how often, and when.

    ``schedules`` has one row of ``source`` and ``schedule`` per source. A total of ``budget`` times
    the corpus word count is allocated to sources in proportion to their mean weights. Each source
    is capped at ``max_epochs`` times its own word count, and the excess is redistributed to the
    others. Documents are never split, so a source misses its target by at most half a document.
    The mix is deterministic for a given ``seed``.

    Null is treated as a regular source. A source with no schedule or zero weight is not sampled,
    and null or negative weights count as 0. Null or wordless text has size 0 and is never sampled.
    Duplicate rows are separate documents, and ids may be null. Text is never truncated. Sampling
    depends only on ``doc_id``, ``source`` and ``text``, and an empty input gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedules: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ):
        if budget < 0 or max_epochs < 1:
            raise ConfigError(
                "a mix needs a budget of 0 or more, and at least one epoch"
            )
        self._docs = docs
        self._ticket = _ticket(docs, seed)
        # Wrap the source in a struct to make the join key null-safe.
        doc_sizes, metrics = cut_and_measure(
            docs.select(
                self._ticket.alias("ticket"),
                F.struct("source").alias("origin"),
                F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
                .cast("bigint")
                .alias("size"),
            ),
            words=F.sum("size"),
        )
        word_budget = budget * (metrics["words"] or 0)
        sources = LookupTable(
            _allocate_source_targets(doc_sizes, schedules, word_budget, max_epochs),
            ["origin"],
        )
        with_offsets = add_running_aggregates(
            doc_sizes, "origin", ["ticket"], {"queue_end": F.col("size")}
        )
        self._plan = sources.join(with_offsets).withColumn(
            "positions", _sampling_positions(max_epochs)
        )

    def plan(self) -> DataFrame:
        """Return one row per document, ordered by first position, with unsampled documents last.

        The columns are ``doc_id``, ``source``, ``size`` and ``source_size`` in words, the source's
        ``target``, the words ``taken`` from the document, and ``positions`` (one entry per sample).
        """
        return self._plan.orderBy(
            F.get("positions", 0).asc_nulls_last(), "ticket"
        ).selectExpr(
            "ticket.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "size * size(positions) AS taken",
            "positions",
        )

    def training_order(self) -> DataFrame:
        """Return one row per sample, range-sorted by ``position``, with ties in shuffled order.

        ``step`` numbers the samples from 0, so the order can be restored after a later shuffle. All
        input columns are preserved, except that existing ``position`` and ``step`` are overwritten.
        """
        rows = self._docs.select(
            self._ticket.alias("ticket"), F.struct("*").alias("row")
        )
        samples = self._plan.selectExpr(
            "0 AS mix", "ticket", "explode(positions) AS position"
        )
        numbered = add_running_aggregates(
            samples, "mix", ["position", "ticket"], {"n_read": F.lit(1)}
        )
        # Rows with the same ticket are identical, so deduplication can keep any one of them.
        joined = numbered.join(rows.dropDuplicates(["ticket"]).hint("merge"), "ticket")
        extra_columns = {"position": F.col("position"), "step": F.col("n_read") - 1}
        return unpack_row(joined.orderBy("n_read"), **extra_columns)


def _ticket(docs: DataFrame, seed: int) -> Column:
    """Build a row's seeded random sort key. Additional columns are used only to break ties."""
    key_columns = ("doc_id", "source", "text")
    tie_breaker = hash_columns(name for name in docs.columns if name not in key_columns)
    return F.struct(
        hash_columns(key_columns, seed).alias("draw"),
        "doc_id",
        tie_breaker.alias("others"),
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each schedule's ``knots``, the cumulative ``areas`` at them, and mean ``weight``."""
    clamped = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    padded = F.when(F.size(clamped) == 1, F.concat(clamped, clamped)).otherwise(clamped)
    knots = F.col("knots")
    n_segments = F.size("knots") - 1

    def append_area(acc: Column, segment: Column) -> Column:
        return F.array_append(
            acc, acc[segment] + (knots[segment] + knots[segment + 1]) / (2 * n_segments)
        )

    areas = F.aggregate(
        F.sequence(F.lit(0), n_segments - 1), F.array(F.lit(0.0)), append_area
    )
    return (
        schedules.where("size(schedule) > 0")
        .groupBy(F.struct("source").alias("origin"))
        .agg(F.max(padded).alias("knots"))
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1))
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted = source_sizes.join(
        _integrate_schedules(schedules).hint("merge"), "origin", "left"
    ).fillna(0, "weight")
    # Sum as decimals so the result does not depend on task completion order.
    weight = F.col("weight").cast("decimal(28, 15)")
    capacity = F.col("source_size") * max_epochs
    sources, metrics = cut_and_measure(weighted, weight=F.sum(weight))
    level = 0.0
    capped_words = 0
    uncapped_weight = metrics["weight"]
    while (
        uncapped_weight
        and (next_level := (word_budget - capped_words) / float(uncapped_weight))
        > level
    ):
        level = next_level
        is_capped = capacity <= F.col("weight") * level
        capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), F.col("weight") * level)
    )


def _sampling_positions(max_epochs: int) -> Column:
    """Compute the times a document is sampled by inverting its source's cumulative demand."""
    knots = F.col("knots")
    areas = F.col("areas")
    n_segments = F.size("knots") - 1

    def compute_midpoint(epoch: Column) -> Column:
        return epoch * F.col("source_size") + F.col("queue_end") - F.col("size") / 2

    def area_to_time(area: Column) -> Column:
        segment = F.size(F.filter(areas, lambda x: x < area)) - 1
        height = knots[segment]
        slope = knots[segment + 1] - knots[segment]
        remainder = (area - areas[segment]) * n_segments
        # Solve height * x + slope * x^2 / 2 = remainder, in a form that is valid for a slope of 0.
        root = F.sqrt(F.greatest(height * height + 2 * slope * remainder, F.lit(0.0)))
        return (segment + 2 * remainder / (height + root)) / n_segments

    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)), compute_midpoint
    )
    within_target = F.filter(
        midpoints, lambda x: (F.col("size") > 0) & (x < F.col("target"))
    )
    return F.transform(
        F.transform(within_target, lambda x: x / F.col("target") * F.col("weight")),
        area_to_time,
    )
