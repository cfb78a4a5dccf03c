"""Finding and replacing stretches of a text with built-in functions.

A span is a struct with ``start`` and ``end``, counted in code points from 0 with the end excluded.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once even where the body uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals or maxima of non-negative integers, by doubling the stride: n log n, not n squared."""
    doublings = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def widen(partial: Column, doubling: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), doubling)
        return F.transform(
            partial,
            lambda value, at: combine(value, F.zeroifnull(F.get(partial, at - stride))),
        )

    return F.aggregate(doublings, values, widen)


def find_all(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as spans with the ``match``. None may be empty."""

    def place(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        )
        steps = F.zip_with(
            gaps.otherwise(matches),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return F.zip_with(
            matches,
            let(steps, lambda lengths: prefix_scan(lengths, add)),
            _span_ending_at,
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), place)


def replace(
    text: Column, spans: Column, substitute: Callable[[Column, Column], Column]
) -> Column:
    """The text with ``substitute(span, width)`` in place of each span, which must begin with its ``start``.

    Where spans overlap, ``width`` is what a span adds to those before it. One that adds nothing is skipped.
    """

    def rewrite(ordered: Column, reached: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            done = F.zeroifnull(F.get(reached, at - 1))
            width = span["end"] - F.greatest(done, span["start"])
            kept = F.substring(text, done + 1, span["start"] - done)
            return F.when(width > 0, F.concat(kept, substitute(span, width)))

        rest = F.substr(text, F.array_max(reached) + 1)
        return F.concat(F.array_join(F.transform(ordered, piece), ""), rest)

    def in_order(ordered: Column) -> Column:
        rewritten = let(
            prefix_scan(ordered["end"], F.greatest),
            lambda reached: rewrite(ordered, reached),
        )
        return F.when(F.size(ordered) > 0, rewritten).otherwise(text)

    return let(F.sort_array(spans), in_order)


def _span_ending_at(match: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")
    )
