"""Document fingerprints as invertible Bloom look-up sketches, with DataFrame expressions only.

A paragraph is a line or, of a long line, a run of sentences.  The digests of a text's
paragraphs are dealt to small groups, and each group is
kept as a table of cells that add up the count, digests and checks of what falls
into them.  Subtracting two versions' tables cancels what they share; cells left
with a single digest give it away and are peeled off, one after another, until
the tables are empty.  A group that can't be emptied is tried again with a larger
table and other hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line of up to 150 characters, or 80 to 150 of a longer one, up to the first sentence end if there is one.
PARAGRAPH = r"[^\n]{1,150}+(?=\n|\z)|[^\n]{80,149}?[.!?](?= )|[^\n]{1,150}"
GROUP = 4  # digests of one version a group is meant for
ROWS = (5, 8, 16, 64, 256)  # rows of the three parts of a table, from the first try on
_FOUND = "array<struct<n:int,key:bigint,check:bigint>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times but computes it once."""
    return F.get(F.transform(F.array(value), body), 0)


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; none for a null or empty text."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _row(check: Column, cell: Column, rows: int) -> Column:
    """Row that a digest takes in the part of the table to which a cell belongs."""
    part = F.when(cell < rows, check).when(cell < 2 * rows, F.shiftright(check, 20)).otherwise(F.shiftright(check, 40))
    return F.pmod(part, F.lit(rows))


def sketch(keys: Column, rows: int) -> Column:
    """The table of 3 * rows cells of some digests."""
    entries = F.transform(keys, lambda key: F.struct(F.lit(1).alias("n"), key.alias("key"), F.xxhash64(key, F.lit(rows)).alias("check")))

    def cells(entries: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(3 * rows - 1)), lambda i: F.aggregate(
            F.filter(entries, lambda e: _row(e["check"], i, rows) == i % rows), _zero(), lambda a, b: _added(a, b)))
    return _let(entries, cells)


def _zero() -> Column:
    return F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("key"), F.lit(0).cast("bigint").alias("check"))


def _added(a: Column, b: Column, sign: int = 1) -> Column:
    def both(name: str) -> Column:
        return a[name].bitwiseXOR(b[name]).alias(name)
    return F.struct((a["n"] + b["n"] * sign).alias("n"), both("key"), both("check"))


def peel(cells: Column, rows: int, most: Column) -> Column:
    """Digests left in a difference of tables, with n = 1 or -1 for the side they are from; null if some stay hidden."""
    def step(done: Column, _: Column) -> Column:
        singles = F.filter(done["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"], F.lit(rows)) == c["check"]))
        return _let(F.get(singles, 0), lambda single: F.when(single.isNull(), done).otherwise(F.struct(
            F.transform(done["cells"], lambda c, i: F.when(
                _row(single["check"], i, rows) == i % rows, _added(c, single, -1)).otherwise(c)).alias("cells"),
            F.concat(done["found"], F.array(single)).alias("found"))))
    start = F.struct(cells.alias("cells"), F.array().cast(_FOUND).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(most, F.lit(1))), start, step, lambda done: F.when(
        ~F.exists(done["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), done["found"]))


def difference(a: Column, b: Column) -> Column:
    """Digests that only one of two versions has, recovered from their sketches: n is 1 for the first, -1 for the second."""
    def recovered(one: Column, other: Column) -> Column:
        return F.coalesce(*(peel(F.zip_with(sketch(one, rows), sketch(other, rows), lambda x, y: _added(x, y, -1)), rows,
                                 F.size(one) + F.size(other)) for rows in ROWS))
    # Digests are dealt in two steps, so that long texts don't go through all their digests for each group.
    count = F.ceil(F.sqrt(F.greatest(F.lit(1), F.ceil(F.greatest(F.size(a), F.size(b)) / GROUP)))).cast("bigint")
    return _let(count, lambda parts: _by_group(a, b, parts, lambda key: key, lambda one, other: _let(
        F.greatest(F.lit(1), F.ceil(F.greatest(F.size(one), F.size(other)) / GROUP)).cast("bigint"),
        lambda groups: _by_group(one, other, groups, lambda key: F.shiftright(key, 32), recovered))))


def _by_group(a: Column, b: Column, groups: Column, number: Callable[[Column], Column], work: Callable[[Column, Column], Column]) -> Column:
    """Deal the digests of two versions to groups by a number and put together what comes of each group."""
    def of_group(g: Column) -> Column:
        one, other = (F.filter(keys, lambda key: F.pmod(number(key), groups) == g) for keys in (a, b))
        return _let(one, lambda one: _let(other, lambda other: work(one, other)))
    return F.flatten(F.transform(F.sequence(F.lit(0).cast("bigint"), groups - 1), of_group))


def likeness(a: Column, b: Column) -> Column:
    """Shared digests of two versions as a share of all, from the sizes and the recovered difference; 1 if both are empty."""
    both = F.size(a) + F.size(b)
    share = _let(F.size(difference(a, b)), lambda apart: (both - apart) / (both + apart))
    return F.when(both == 0, 1.0).otherwise(share).cast("double")


def fingerprint(keys: Column) -> Column:
    """Short name of a version: a digest of its first-size sketch, the same for equal texts."""
    return F.sha2(F.to_json(sketch(keys, ROWS[0])), 256)
