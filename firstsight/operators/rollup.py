"""Occurrence rollups: one row per distinct field tuple with its first and last time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.sources.tables import EVENT_TIME


def occurrence_rollup(df: DataFrame, fields: Sequence[str], ts: str = EVENT_TIME, count: str | None = None) -> DataFrame:
    """Per field tuple, the least and greatest event time, and the number of rows if
    ``count`` names a column for it. Null is a group of its
    own. Partial aggregation runs before the shuffle, so a hot tuple collapses
    to one row per task."""
    return df.groupBy(*fields).agg(
        F.min(ts).alias("first_occurrence"), F.max(ts).alias("last_occurrence"),
        *([F.count(F.lit(1)).alias(count)] if count else []))


def union_rollups(rollups: Sequence[DataFrame]) -> DataFrame:
    """Stack per-table rollups without re-aggregating: a tuple found in two tables
    appears twice, each row with its own table's times."""
    return reduce(lambda a, b: a.unionByName(b), rollups)


def newest_first(rollup: DataFrame) -> DataFrame:
    """A rollup ordered by first occurrence, newest first."""
    return rollup.orderBy(F.col("first_occurrence").desc())


def high_water_mark(df: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """The greatest event time as one row (null on empty input)."""
    return df.agg(F.max(ts).alias("last_occurrence"))


def latest_occurrence(df: DataFrame, ts: str = EVENT_TIME) -> DataFrame:
    """The greatest event time, or no row when there is none."""
    return high_water_mark(df, ts).where(F.col("last_occurrence").isNotNull())
