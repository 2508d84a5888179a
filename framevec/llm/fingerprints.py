"""Document fingerprints as invertible Bloom lookup tables, in built-in functions only.

Each paragraph's digest is added to one cell in each of three rows. A cell holds a count, the XOR of
its digests, and the XOR of their checksums. When one version's table is subtracted from another's,
the shared paragraphs cancel. A cell left with a single digest gives it away, and taking that digest
out of its other cells frees more (Goodrich and Mitzenmacher, 2011; Eppstein et al., 2011).

A table is an array of its non-empty cells. Nothing is shuffled, and a text of ``n`` paragraphs
takes about ``n log n`` steps per attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framevec.llm.columns import unpack_row, sanitize_text
from framevec.schema import quoted

SKETCH_ROWS = 3
# Cells per row of a fingerprint. It gives back differences of up to about a dozen paragraphs.
DEFAULT_WIDTH = 8
# Each retry multiplies the width by this, up to what an integer cell number can hold.
WIDTH_GROWTH_FACTOR = 8
MAX_WIDTH = 1 << 29
# An attempt that is still peeling after this many waves counts as failed.
MAX_PEEL_ROUNDS = 24


def compare_versions(docs: DataFrame, others: Sequence[str]) -> DataFrame:
    """Fingerprint each ``text``, and compare it with its versions in the columns ``others``.

    Adds ``fingerprint``, and ``versions``: for each of ``others`` a struct of its ``fingerprint``
    and its ``difference`` from the text, as :func:`compare` gives it. They replace any columns of
    these names. Null texts count as empty, and texts of any length are read whole. Every row is
    handled by itself, repeated or not, and an empty table stays empty.
    """
    texts = F.array(*map(quoted, others)).cast("array<string>")
    sketched = docs.select(
        F.struct("*").alias("row"),
        build_sketch("text").alias("own"),
        F.transform(texts, lambda it: build_sketch(it)).alias("others"),
    )

    def version(other: Column) -> Column:
        return _struct(
            fingerprint=serialize_sketch(other),
            difference=compare_sketches(F.col("own"), other),
        )

    versions = F.transform("others", version)
    return unpack_row(
        sketched, fingerprint=serialize_sketch(F.col("own")), versions=versions
    )


def build_sketch(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Sketch a text, as a struct of its paragraphs' ``digests``, the ``width`` and the ``cells``.

    Paragraphs are the distinct lines that hold more than ASCII white space, so their order and
    repeats do not matter. A null or empty text has none. Texts of any length are read whole.
    """
    blank = F.lit(" \t\x0b\x0c\r")
    paragraphs = F.filter(
        F.split(sanitize_text(text), "\n"), lambda it: F.btrim(it, blank) != ""
    )
    return _let(
        F.array_distinct(F.transform(paragraphs, lambda it: F.xxhash64(it))),
        lambda digests: _struct(
            digests=digests,
            width=F.lit(width),
            cells=_add_up(_entries(digests, F.lit(width), 1)),
        ),
    )


def serialize_sketch(sketched: Column) -> Column:
    """A sketch's table as a string of bounded length. Equal texts have equal fingerprints."""

    def spell(it: Column) -> Column:
        return F.concat_ws(
            ":", it["cell"], it["count"], F.hex(it["digest"]), F.hex(it["checksum"])
        )

    return F.concat_ws(",", sketched["width"], F.transform(sketched["cells"], spell))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compare two stored fingerprints, for when the texts are not at hand.

    The result is that of :func:`compare`, or null if they differ too much for their width, were
    made with different widths, or are null.
    """
    width = F.substring_index(old, ",", 1).cast("int")

    def subtract(tables: Column) -> Column:
        n_entries = F.aggregate(
            tables["old"]["count"], F.lit(0), lambda total, it: total + it
        )
        peeled = _peel(_subtract_tables(tables["old"], tables["new"]), width)
        return _let(
            peeled, lambda it: _summarize_difference(it, n_entries / SKETCH_ROWS)
        )

    comparable = width == F.substring_index(new, ",", 1).cast("int")
    return F.when(
        comparable,
        _let(_struct(old=_parse_cells(old), new=_parse_cells(new)), subtract),
    )


def compare_sketches(old: Column, new: Column) -> Column:
    """Find the paragraphs in which two columns of sketches of the same width differ.

    The tables are subtracted and peeled. While cells are left over, they are built again, wider.
    The result is a struct of the sorted digests ``removed`` and ``added`` (``xxhash64`` of the
    paragraph), the ``width`` that sufficed, and ``likeness``: the share of all their paragraphs
    that both have, which is 1 for two empty texts.
    """

    def retry(failed: Column) -> Column:
        width = (
            F.least(failed["width"], F.lit(MAX_WIDTH // WIDTH_GROWTH_FACTOR))
            * WIDTH_GROWTH_FACTOR
        )
        return _let(
            width,
            lambda it: _peel(
                _rebuild_difference_table(old["digests"], new["digests"], it), it
            ),
        )

    return F.aggregate(
        F.array_repeat(
            F.lit(0), MAX_WIDTH.bit_length() // (WIDTH_GROWTH_FACTOR.bit_length() - 1)
        ),
        _peel(_subtract_tables(old["cells"], new["cells"]), old["width"]),
        lambda last, _: F.when(F.size(last["cells"]) == 0, last).otherwise(retry(last)),
        lambda last: _summarize_difference(last, F.size(old["digests"])),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return F.aggregate(F.array(), value, lambda held, _: held, body)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _cell(cell: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return _struct(cell=cell, count=count, digest=digest, checksum=checksum)


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _entries(digests: Column, width: Column, sign: int) -> Column:
    """What putting ``digests`` into a table (1), or taking them out (-1), adds to its cells."""

    def in_row(row: int) -> Column:
        def entry(digest: Column) -> Column:
            cell = F.pmod(F.hash(digest, F.lit(row)), width) * SKETCH_ROWS + row
            return _cell(cell, F.lit(sign), digest, _checksum(digest))

        return F.transform(digests, entry)

    return F.concat(*map(in_row, range(SKETCH_ROWS)))


def _add_up(entries: Column) -> Column:
    """Merge the entries of each cell, and leave out the cells in which everything cancels."""

    def add(left: Column, right: Column) -> Column:
        digest, checksum = (
            left[it].bitwiseXOR(right[it]) for it in ("digest", "checksum")
        )
        return _cell(left["cell"], left["count"] + right["count"], digest, checksum)

    def merge(ordered: Column) -> Column:
        def total(start: Column, last: Column) -> Column:
            rest = F.sequence(start + 1, last)
            several = F.aggregate(
                rest, ordered[start], lambda so_far, at: add(so_far, ordered[at])
            )
            return F.when(start == last, ordered[start]).otherwise(several)

        def totals(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda last, n: total(
                    F.coalesce(F.get(ends, n - 1) + 1, F.lit(0)), last
                ),
            )

        def if_last(entry: Column, at: Column) -> Column:
            return F.when(~entry["cell"].eqNullSafe(F.get(ordered, at + 1)["cell"]), at)

        return _let(
            F.filter(F.transform(ordered, if_last), lambda at: at.isNotNull()), totals
        )

    cells = _let(F.sort_array(entries), merge)
    return F.filter(cells, lambda it: (it["count"] != 0) | (it["digest"] != 0))


def _subtract_tables(old: Column, new: Column) -> Column:
    def negate(it: Column) -> Column:
        return _cell(it["cell"], -it["count"], it["digest"], it["checksum"])

    return _add_up(F.concat(old, F.transform(new, negate)))


def _rebuild_difference_table(
    old_digests: Column, new_digests: Column, width: Column
) -> Column:
    """The difference of two tables of another width, added up in one go."""
    return _add_up(
        F.concat(_entries(old_digests, width, 1), _entries(new_digests, width, -1))
    )


def _peel(cells: Column, width: Column) -> Column:
    """Take out all lone digests, wave after wave. The attempt failed if ``cells`` are left."""

    def lone(state: Column, sign: int) -> Column:
        def is_lone(it: Column) -> Column:
            return (it["count"] == sign) & (it["checksum"] == _checksum(it["digest"]))

        return F.array_distinct(F.filter(state["cells"], is_lone)["digest"])

    def wave(state: Column) -> Column:
        def take_out(found: Column) -> Column:
            removed, added = found["removed"], found["added"]
            undone = _entries(removed, width, -1), _entries(added, width, 1)
            return _struct(
                cells=_add_up(F.concat(state["cells"], *undone)),
                removed=F.concat(state["removed"], removed),
                added=F.concat(state["added"], added),
                width=width,
                ended=F.size(removed) + F.size(added) == 0,
            )

        return _let(_struct(removed=lone(state, 1), added=lone(state, -1)), take_out)

    nothing = F.array().cast("array<bigint>")
    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_PEEL_ROUNDS),
        _struct(
            cells=cells, removed=nothing, added=nothing, width=width, ended=F.lit(False)
        ),
        lambda state, _: F.when(state["ended"], state).otherwise(wave(state)),
    )


def _summarize_difference(peeled: Column, n_old: Column) -> Column:
    n_shared = n_old - F.size(peeled["removed"])
    n_all = n_old + F.size(peeled["added"])
    found = _struct(
        removed=F.sort_array(peeled["removed"]),
        added=F.sort_array(peeled["added"]),
        width=peeled["width"],
        likeness=F.when(n_all > 0, n_shared / n_all).otherwise(1.0),
    )
    return F.when(F.size(peeled["cells"]) == 0, found)


def _parse_cells(spelled: Column) -> Column:
    def read(parts: Column) -> Column:
        digest, checksum = (F.conv(parts[at], 16, -10).cast("bigint") for at in (2, 3))
        return _cell(parts[0].cast("int"), parts[1].cast("int"), digest, checksum)

    cells = F.filter(F.split(spelled, ","), lambda _, at: at > 0)
    return F.transform(F.transform(cells, lambda it: F.split(it, ":")), read)
