"""Character spans found by regular expressions, as built-in column expressions.

A span is a struct of ``start``, ``rank``, ``kind`` and ``end``: code-point offsets,
end exclusive; ``rank`` is the kind's place in its list, so that arrays of spans sort
by start, then kind.

Patterns run in the JVM on whole texts. Repetitions in them are possessive (``++``)
wherever nothing that follows could need a character back: such loops neither recurse
nor retry, so one very long run of characters costs linear time and no stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _running_totals(numbers: Column) -> Column:
    """Sums of the first 1, 2, 3 ... integers of an array, by way of sums over blocks."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _BLOCK).cast("int")),
        lambda k: _sum(F.slice(numbers, k * _BLOCK + 1, _BLOCK)),
    )

    def upto(i: Column, sums: Column) -> Column:
        block = F.floor(i / _BLOCK).cast("int")
        return _sum(F.slice(sums, F.lit(1), block)) + _sum(
            F.slice(numbers, block * _BLOCK + 1, i % _BLOCK + 1)
        )

    return bind(blocks, lambda sums: F.transform(numbers, lambda _, i: upto(i, sums)))


def without_match(span: Column) -> Column:
    return F.struct(span["start"], span["rank"], span["kind"], span["end"])


def regex_spans(text: Column, pattern: str, kind: str, rank: int, accept=None) -> Column:
    """The spans of ``regex_matches``, without their strings."""
    return F.transform(regex_matches(text, pattern, kind, rank, accept), without_match)


def regex_matches(
    text: Column,
    pattern: str,
    kind: str,
    rank: int,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` whose matched string ``accept`` takes.

    A rejected match is dropped, not retried. Spark returns matched strings and the
    gaps between them, not offsets; the offsets are running totals of their lengths.
    ``text`` must not be null. Texts without a match are left after one search.
    """
    def located(found: Column) -> Column:
        widths = F.transform(
            F.split(text, pattern, -1),
            lambda gap, i: F.length(gap) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0),
        )
        spans = bind(
            bind(widths, _running_totals),
            lambda starts: F.transform(
                found,
                lambda m, i: F.struct(
                    F.get(starts, i).alias("start"),
                    F.lit(rank).alias("rank"),
                    F.lit(kind).alias("kind"),
                    (F.get(starts, i) + F.length(m)).alias("end"),
                    m.alias("match"),
                ),
            ),
        )
        if accept is not None:
            spans = F.filter(spans, lambda s: F.coalesce(accept(s["match"]), F.lit(False)))
        return spans

    matched = bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,match:string>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), matched).otherwise(none)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span in order, comma-joined."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def masked(text: Column, spans: Column, mask: Callable[[Column], Column]) -> Column:
    """The text with every span replaced by ``mask(kind)``; overlapping spans become one mask."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def put(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        fresh = F.struct(s["end"].alias("at"), F.concat(done["out"], gap, mask(s["kind"])).alias("out"))
        longer = F.struct(F.greatest(s["end"], done["at"]).alias("at"), done["out"].alias("out"))
        return F.when(s["start"] >= done["at"], fresh).otherwise(longer)

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(F.array_sort(spans), begin, put, rest))
