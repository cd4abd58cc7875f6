"""Detectors: first-seen keys (listlike) and recent-count bursts (aggregate).

The list detector answers "which recent key combinations did the baseline month
not contain?" and reports each novel key once, with the context of its earliest
recent event. It is built from three distributed steps:

1. ``earliest_rows`` reduces the recent rows to one row per key with a ``min``
   over a struct, a declarative aggregate with map-side partial aggregation, so
   a hot key (a bulk sender) collapses per task before any shuffle.
2. ``known_among`` reduces the baseline to distinct keys within each task, before
   anything is shuffled, and semi-joins those to the recent keys.
3. A null-safe anti join of the recent keys with the matched known keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstsight.operators.joins import anti_join_null_safe, left_join_null_safe, semi_join_null_safe
from firstsight.sources.tables import EVENT_TIME

_PICK = "_pick"


def earliest_rows(df: DataFrame, key: Sequence[str], context: Sequence[str], ts: str = EVENT_TIME,
                  also: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per key: the row first by ``ts``, ties going to the smallest
    context values in column-name order, nulls last. ``also`` names further
    aggregates of each key's rows."""
    also = also or {}
    order = sorted(c for c in context if c not in key)
    parts = [F.col(ts).alias(ts)]
    for c in order:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    picked = df.groupBy(*key).agg(F.min(F.struct(*parts)).alias(_PICK), *[c.alias(name) for name, c in also.items()])
    return picked.select(*key, *[F.col(f"{_PICK}.{c}").alias(c) for c in order], F.col(f"{_PICK}.{ts}").alias(ts), *also)


def known_among(known: DataFrame, recent_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """The distinct known keys that also occur among the recent keys."""
    return semi_join_null_safe(known.select(*key).distinct(), recent_keys.select(*key), key)


def novel_keys(recent: DataFrame, known: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``recent`` whose key the known set lacks (EXCEPT semantics: null equals null)."""
    return anti_join_null_safe(recent, known_among(known, recent, key), key)


def label_anomaly(alerts: DataFrame, name: str) -> DataFrame:
    """Add the rule's name as the constant ``anomaly`` label."""
    return alerts.withColumn("anomaly", F.lit(name))


def detect_novel(
    recent: DataFrame,
    known: DataFrame,
    key: Sequence[str],
    target: str,
    context: Sequence[str],
    name: str,
    ts: str = EVENT_TIME,
    guard_empty: bool = True,
) -> DataFrame:
    """One labelled row per recent key absent from ``known``.

    A null target drops the row. Context comes from the key's own earliest
    recent row. When ``guard_empty`` is set and the known rows are empty (the
    baseline is missing, not quiet), nothing is reported.
    """
    first = earliest_rows(recent.where(F.col(target).isNotNull()), key, context, ts)
    out = label_anomaly(novel_keys(first, known, key), name)
    if guard_empty and known.isEmpty():
        return out.where(F.lit(False))
    return out


def detect_count(
    recent: DataFrame,
    baseline: DataFrame,
    key: Sequence[str],
    target: str,
    threshold: int,
    name: str,
    ts: str = EVENT_TIME,
    events: str | None = None,
    known_events: str | None = None,
) -> DataFrame:
    """Keys whose recent row count is strictly above ``threshold``, with their
    earliest recent time and their baseline row count beside it (0 if none).
    Every row counts, repeated deliveries included; a recent row stands for as
    many as its column ``events`` says, if one is named, and a baseline row for
    ``known_events``."""
    counts = (
        recent.where(F.col(target).isNotNull())
        .groupBy(*key)
        .agg((F.sum(events) if events else F.count(F.lit(1))).alias("recent_count"), F.min(ts).alias(ts))
        .where(F.col("recent_count") > F.lit(threshold))
    )
    per_key = baseline.groupBy(*key).agg((F.sum(known_events) if known_events else F.count(F.lit(1))).alias("baseline_count"))
    base = semi_join_null_safe(per_key, counts, key)
    return (
        left_join_null_safe(counts, base, key)
        .withColumn("baseline_count", F.coalesce("baseline_count", F.lit(0)).cast("bigint"))
        .withColumn("anomaly", F.lit(name))
        .select(*key, "recent_count", "baseline_count", ts, "anomaly")
    )
