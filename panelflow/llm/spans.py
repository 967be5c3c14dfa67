"""Spans of texts, (kind, start, end) in code points, found and summed up by column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import let

BLOCK = 512


def running_totals(numbers: Column) -> Column:
    """The sum up to and including each element of an int array.

    Appending copies an array, so blocks are summed on their own first, which
    keeps an array of a million elements cheap.
    """
    def totals(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(values, start, lambda at, n: F.struct(
            (at["sum"] + n).alias("sum"), F.array_append(at["all"], at["sum"] + n).alias("all")), lambda at: at["all"])

    def joined(blocks: Column) -> Column:
        ends = totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return let(ends, lambda end: F.flatten(F.transform(blocks, lambda b, i: F.transform(
            b, lambda n: n + F.coalesce(F.get(end, i - 1), F.lit(0))))))

    def cut(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))
        return let(F.transform(firsts, lambda i: totals(F.slice(values, i, BLOCK))), joined)

    return let(numbers, lambda values: F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(cut(values)))


def matches(text: Column, pattern: str, kind: str, holds: Callable[[Column], Column] | None = None,
            accepts: Callable[[Column, Column], Column] | None = None, context: int = 0) -> Column:
    """The pattern's leftmost matches as spans, without those for which ``holds`` is false.

    ``accepts`` gets a match and the ``context`` characters before it, and may
    turn it down. What lies between the matches gives their places.
    """
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match))
        rows = F.zip_with(running_totals(steps), found, lambda end, match: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))
        if holds:
            rows = F.filter(rows, lambda s: holds(s["match"]))
        if accepts:
            rows = F.filter(rows, lambda s: accepts(s["match"], F.substring(
                text, F.greatest(s["start"] - context, F.lit(0)) + 1, F.least(s["start"], F.lit(context)))))
        return F.transform(rows, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return let(F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>")),
               lambda found: F.when(F.exists(found, holds) if holds else F.size(found) > 0, placed(found)).otherwise(none))


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counts(spans: Column, *kinds: str) -> list[Column]:
    return [F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
