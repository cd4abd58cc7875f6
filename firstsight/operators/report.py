"""Ordering and reports over alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.sources.tables import EVENT_TIME


def order_by_target(alerts: DataFrame, target: str) -> DataFrame:
    """Alerts ordered by their subject, ascending in binary order."""
    return alerts.orderBy(F.col(target).asc_nulls_last())


def anomaly_report(alerts: DataFrame, tie_break: tuple[str, ...], n: int = 20, ts: str = EVENT_TIME) -> DataFrame:
    """The ``n`` newest alerts, ties broken by ``tie_break`` ascending, nulls last.
    A top-k: Spark keeps ``n`` rows per task and merges them, never sorting all."""
    order = [F.col(ts).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break]]
    return alerts.orderBy(*order).limit(n)
