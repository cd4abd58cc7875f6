"""Time windows of the baseline and detection jobs.

Each window compares the bare event-time column with folded literals, so the
predicate reaches the Parquet scan (row-group pruning by min/max statistics).
A table laid out by day, with a ``event_date`` partition column holding the
UTC date of the event time, is also pruned to the window's days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.time import RunClock, between, ts_lit
from firstsight.sources.tables import END_TIME, EVENT_TIME


DAY_PARTITION = "event_date"


def _utc_day(t: dt.datetime) -> dt.date:
    return t.astimezone(dt.timezone.utc).date() if t.tzinfo else t.date()


def time_window(df: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None, ts: str = EVENT_TIME) -> DataFrame:
    """Rows with ``ts`` in [lo, hi], both inclusive; null times never qualify."""
    out = df.where(between(F.col(ts), lo, hi))
    if ts == EVENT_TIME and DAY_PARTITION in df.columns:
        if lo is not None:
            out = out.where(F.col(DAY_PARTITION) >= F.lit(_utc_day(lo)))
        if hi is not None:
            out = out.where(F.col(DAY_PARTITION) <= F.lit(_utc_day(hi)))
    return out


def baseline_window(df: DataFrame, clock: RunClock, ts: str = EVENT_TIME) -> DataFrame:
    """[as_of - 1 calendar month, midnight of as_of's day]: the month a baseline covers."""
    lo, hi = clock.baseline_bounds()
    return time_window(df, lo, hi, ts)


def recent_window(df: DataFrame, clock: RunClock, ts: str = EVENT_TIME) -> DataFrame:
    """First poll: the five minutes up to as_of."""
    return time_window(df, clock.first_run_start(), clock.as_of, ts)


def resume_window(df: DataFrame, cursor: dt.datetime, clock: RunClock, ts: str = EVENT_TIME) -> DataFrame:
    """Resumed poll: from the saved cursor to as_of, with no cap on length.
    The cursor end is inclusive, so an event at the cursor is not lost."""
    return time_window(df, cursor, clock.as_of, ts)


def freshness_guard(df: DataFrame, clock: RunClock, end: str = END_TIME) -> DataFrame:
    """Drop records whose end time is not strictly after as_of - 1 day; null fails."""
    return df.where(F.col(end) > ts_lit(clock.freshness_floor()))


def before(df: DataFrame, t: dt.datetime, ts: str = EVENT_TIME) -> DataFrame:
    """Rows strictly before ``t``."""
    return df.where(F.col(ts) < ts_lit(t))
