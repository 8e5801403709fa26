"""Pattern matches with their positions, as array columns of built-in functions.

A span is a struct of ``kind``, ``start`` and ``end`` (code points, end
exclusive), the matched ``value`` and up to ``CONTEXT`` characters ``before``
it. Patterns are Java regular expressions; those here use possessive
quantifiers, so that a very long text neither backtracks nor recurses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
#: Matches that are numbered, or replaced, in one go.
BLOCK = 128
SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_sums(steps: Column) -> Column:
    """The sum of all ``steps`` (an array of bigint, not empty) up to each one.

    Sums grow one array by one element at a time, so they are made within
    blocks, and then for the blocks; a text with many matches takes time in
    proportion to them.
    """
    def sums(values: Column) -> Column:
        start = F.array(F.lit(0).cast("bigint"))
        return F.aggregate(values, start, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    last = lambda values: ((F.size(values) - 1) / F.lit(BLOCK)).cast("int")
    blocks = bound(steps, lambda values: F.transform(
        F.sequence(F.lit(0), last(values)), lambda i: sums(F.slice(values, i * BLOCK + 1, F.lit(BLOCK)))))
    return bound(blocks, lambda found: F.flatten(F.zip_with(
        found, F.slice(sums(F.transform(found, lambda block: F.element_at(block, -1))), F.lit(1), F.size(found)),
        lambda block, before: F.transform(F.slice(block, F.lit(2), F.lit(BLOCK)), lambda x: before + x))))


def located(text: Column, pattern: str, kind: str, size: Callable[[Column], Column] = F.length) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in ``text``.

    ``size`` measures the text before and inside a match; by default in
    characters.
    """
    long = lambda part: size(part).cast("bigint")

    def spans(values: Column) -> Column:
        # The text after the last match is left out.
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        parts = F.zip_with(gaps, values, lambda gap, value: F.struct(
            long(gap).alias("gap"), long(value).alias("size"), value.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("before")))
        return bound(parts, lambda found: F.zip_with(
            found, running_sums(F.transform(found, lambda m: m["gap"] + m["size"])), lambda m, end: F.struct(
                F.lit(kind).alias("kind"), (end - m["size"]).alias("start"), end.alias("end"), m["value"].alias("value"),
                m["before"].alias("before"))))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda values: F.when(F.size(values) > 0, spans(values)).otherwise(no_spans()))


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans by start, then by the order of ``kinds``, comma-joined."""
    place = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), place(s).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def how_many(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
