"""Null-safe and skew-safe joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_R = "_r_"


def _right_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(_R + c) for c in key])


def _null_safe(key: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(_R + c)) for c in key])


def semi_join_null_safe(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right``, null matching null."""
    return left.join(_right_keys(right, key), _null_safe(key), "left_semi")


def anti_join_null_safe(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right``, null matching null.
    A plain anti join would treat a null key part as never known."""
    return left.join(_right_keys(right, key), _null_safe(key), "left_anti")


def left_join_null_safe(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join on a null-safe key; ``right``'s other columns are kept as they are."""
    others = [c for c in right.columns if c not in key]
    r = right.select(*[F.col(c).alias(_R + c) for c in key], *others)
    return left.join(r, _null_safe(key), "left").drop(*[_R + c for c in key])


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], buckets: int = 16) -> DataFrame:
    """Inner equi-join that spreads each key over ``buckets`` tasks.

    Every row of ``big`` gets a deterministic salt from a hash of its own values
    (stable under task retries); ``small`` is replicated once per salt value. A
    key holding a third of ``big`` is then split ``buckets`` ways instead of
    landing in one task. Only ``small`` grows, by a fixed factor.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")))
    return salted_big.join(salted_small, [*on, "_salt"], "inner").drop("_salt")


def tiled_join(big: DataFrame, small: DataFrame, on: Sequence[str], rows: int = 4096, matches: int = 1024) -> DataFrame:
    """Inner equi-join for keys with many rows on both sides.

    The result holds every row of ``big`` with every match, so it grows faster
    than its input. Each frequent key is cut into tiles of about ``rows`` rows of
    ``big`` and ``matches`` rows of ``small``, and the tiles are dealt over tasks.
    A task then writes few distinct values, and Parquet stores each of them once
    instead of repeating it in every row. The keys are counted when this is
    called; the list of those to cut is short, as each fills a tile.
    """
    on = list(on)
    counts = big.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).join(
        small.groupBy(*on).agg(F.count(F.lit(1)).alias("_matches")), on)
    tiles = counts.withColumns({"_down": F.ceil(F.col("_rows") / rows), "_across": F.ceil(F.col("_matches") / matches)})
    is_cut = F.col("_down") * F.col("_across") > 1
    filled = F.greatest(F.col("_rows") * F.col("_across") / rows, F.col("_matches") * F.col("_down") / matches)
    # Keys that fit one tile share a single row with a null key, which joins with nothing.
    listed = tiles.groupBy(*[F.when(is_cut, F.col(c)).alias(c) for c in on], "_down", "_across").agg(
        F.sum(filled).alias("_filled")).toArrow()
    tasks = ceil(sum(listed["_filled"].to_pylist()))
    if tasks <= 4:  # one task could write them all
        return big.join(small, on)
    cut = F.broadcast(big.sparkSession.createDataFrame(listed).drop("_filled"))

    def deal(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one tile of its own side, repeated for every tile of the other."""
        own_tile = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.coalesce(own, F.lit(1)))
        other_tiles = F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1)
        return df.join(cut, on, "left").select(
            *df.columns, own_tile.alias(own), F.explode(other_tiles).alias(other),
        ).repartition(tasks, *on, "_down", "_across")

    # A merge join keeps the rows of a tile together.
    return deal(big, "_down", "_across").join(
        deal(small, "_across", "_down").hint("merge"), [*on, "_down", "_across"]).drop("_down", "_across")
