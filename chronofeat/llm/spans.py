"""Positions of regular-expression matches, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

#: Steps whose results are gathered before they join the rest; keeps long folds from copying much.
CHUNK = 128
#: Code points in the pieces from which the surroundings of a match are read.
PIECE = 1024


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def fold(items: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Walk ``items`` with a position ``at`` from 0, gathering what each step adds to ``out``.

    ``step(at, item)`` returns the next position and an array to append. ``none`` is an empty array of
    that type. The result is a struct (at, out).
    """

    def one(state: Column, item: Column) -> Column:
        at, more = step(state["at"], item)
        return F.struct(at.cast("int").alias("at"), F.when(F.size(more) > 0, F.concat(state["out"], more)).otherwise(state["out"]).alias("out"))

    def chunk(state: Column, first: Column) -> Column:
        inner = F.aggregate(F.slice(items, first, CHUNK), F.struct(state["at"].alias("at"), none.alias("out")), one)
        return let(inner, lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], s["out"]).alias("out")))

    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK)), start, chunk)


def _reader(text: Column, then: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``then(read)``, where ``read(start, n)`` is up to ``PIECE`` code points of the text at a cost that its length doesn't raise."""

    def use(pieces: Column) -> Column:
        def read(start: Column, n: Column) -> Column:
            at = F.floor(start / PIECE).cast("int")
            two = F.concat(F.coalesce(F.get(pieces, at), F.lit("")), F.coalesce(F.get(pieces, at + 1), F.lit("")))
            return F.substring(two, start - at * PIECE + 1, n)

        return then(read)

    return let(F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0)), use)


def match_spans(
    text: Column,
    pattern: str | Column,
    keep: Callable[[Column], Column],
    row: Callable[[Column, Column, Column], Column],
    context: int = 0,
    overlapping: bool = False,
) -> Column:
    """Array of ``row(start, end, near)`` for leftmost non-overlapping matches that pass ``keep``.

    Offsets count code points and the end is exclusive. ``near`` is the match with up to ``context``
    code points on each side, whatever else matches there. Matches must not be empty. The text between
    two matches comes from splitting at the same pattern, so running lengths give positions.
    With ``overlapping``, the pattern (without groups of its own) is tried from every position.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    if overlapping:  # looks ahead for the match and steps over its first character only
        regex = F.concat(F.lit("(?=("), regex, F.lit("))(?s:.)"))
    none = F.filter(F.array(row(F.lit(0), F.lit(0), F.lit(""))), lambda _: F.lit(False))

    def walk(found: Column) -> Column:
        def steps(gaps: Column) -> Column:
            return F.transform(found, lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("match")))

        def spans(read: Callable[[Column, Column], Column] | None) -> Column:
            def step(at: Column, x: Column) -> tuple[Column, Column]:
                start = at + F.length(x["gap"])
                end = start + F.length(x["match"])
                near = x["match"]
                if read:
                    before = F.least(start, F.lit(context))
                    near = F.concat(read(start - before, before), near, read(end, F.lit(context)))
                return start + 1 if overlapping else end, F.when(keep(x["match"]), F.array(row(start, end, near))).otherwise(none)

            return let(let(F.split(text, regex, -1), steps), lambda s: fold(s, none, step)["out"])

        return F.when(F.exists(found, keep), _reader(text, spans) if context else spans(None)).otherwise(none)

    return let(F.regexp_extract_all(text, regex, F.lit(int(overlapping))), walk)
