"""Where patterns occur in a text, as column expressions.

A span is a struct of ``start`` and ``end`` in characters (end exclusive), ``kind``
and ``value``. Patterns are written so that they match the same text as their
plain forms, but never try a long run of characters again from its middle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def matches(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column]) -> Column:
    """The non-overlapping matches of ``pattern`` whose value passes ``keep``.

    The pieces between the matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast(f"array<{SPAN}>")

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + piece["gap"]
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNotNull() & keep(piece["value"]), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(none)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, cuts: Column) -> Column:
    """``text`` with each span of ``cuts`` (sorted structs of ``start``, ``end`` and
    ``by``) replaced by its ``by``. A span that begins inside an earlier one only
    extends it."""

    def add(seen: Column, cut: Column) -> Column:
        fresh = cut["start"] >= seen["at"]
        part = F.concat(F.substr(text, seen["at"] + 1, cut["start"] - seen["at"]), cut["by"])
        return F.struct(F.greatest(seen["at"], cut["end"]).alias("at"), F.when(fresh, F.concat(seen["out"], F.array(part))).otherwise(seen["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(cuts, start, add, lambda seen: F.concat(F.array_join(seen["out"], ""), F.substr(text, seen["at"] + 1, F.length(text))))
