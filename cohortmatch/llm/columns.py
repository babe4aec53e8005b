"""Column helpers for whole texts: words, windows of words, matches with their places."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

SPACES = "\t\n\x0b\f\r "
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for texts without words."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def windows(items: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` items; an empty array where there are fewer."""
    count = F.size(items) - width + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(items, i, width)))).otherwise(
        F.array().cast("array<bigint>"))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches, as an array of start, end and the value of a group.

    Places are code points and the end is exclusive.  The text between matches
    gives their places.
    """

    def places(gaps: Column, found: Column, values: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

        def step(state: Column, i: Column) -> Column:
            begin = state["at"] + F.length(gaps[i])
            end = begin + F.length(found[i])
            return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(begin.alias("start"), end.alias("end"), values[i].alias("value"))).alias("out"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda state: state["out"])

    parts = [F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")]
    if group:
        parts.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"))
    found = let(F.struct(*parts), lambda m: places(m["gaps"], m["found"], m["values" if group else "found"]))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))
