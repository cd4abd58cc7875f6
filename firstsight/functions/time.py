"""Run clock and time expressions.

Every job runs for one explicit instant, ``as_of``, in one explicit zone. All
window bounds are derived from it once, on the Spark driver, and enter the plan as
literals, so Catalyst folds them and pushes the comparisons into the Parquet
scan. Nothing depends on the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
MICROS_PER_DAY = 86_400_000_000


def minus_months(local: dt.datetime, months: int) -> dt.datetime:
    """Calendar-month subtraction on a wall-clock time; the day clamps to the month's end."""
    y, m = divmod(local.month - 1 - months, 12)
    year, month = local.year + y, m + 1
    day = min(local.day, calendar.monthrange(year, month)[1])
    return local.replace(year=year, month=month, day=day)


@dataclass(frozen=True)
class RunClock:
    """The instant a job runs for.

    With a ``zone`` the event times are instants (Spark ``TIMESTAMP``) and wall
    clock rules (midnight, calendar months) apply in that zone. Without one the
    event times carry no zone (``TIMESTAMP_NTZ``) and are used as written.
    """

    as_of: dt.datetime
    zone: str | None = None

    @classmethod
    def at(cls, wall_time: str | dt.datetime, zone: str | None = None) -> RunClock:
        t = dt.datetime.fromisoformat(wall_time) if isinstance(wall_time, str) else wall_time
        if zone is not None:
            t = t.replace(tzinfo=ZoneInfo(zone)) if t.tzinfo is None else t.astimezone(ZoneInfo(zone))
            t = t.astimezone(UTC)
        return cls(t, zone)

    @classmethod
    def at_utc(cls, utc_time: str | dt.datetime, zone: str) -> RunClock:
        t = dt.datetime.fromisoformat(utc_time) if isinstance(utc_time, str) else utc_time
        return cls(t.replace(tzinfo=UTC) if t.tzinfo is None else t.astimezone(UTC), zone)

    # wall-clock helpers -------------------------------------------------
    def _local(self, t: dt.datetime) -> dt.datetime:
        return t.astimezone(ZoneInfo(self.zone)) if self.zone else t

    def _instant(self, local: dt.datetime) -> dt.datetime:
        if self.zone is None:
            return local
        naive = local.replace(tzinfo=None)
        return naive.replace(tzinfo=ZoneInfo(self.zone)).astimezone(UTC)

    def minus(self, delta: dt.timedelta) -> dt.datetime:
        """Exact duration before as_of."""
        return self.as_of - delta

    def months_back(self, months: int = 1) -> dt.datetime:
        return self._instant(minus_months(self._local(self.as_of), months))

    def day_start(self) -> dt.datetime:
        """Midnight of as_of's date in the run zone."""
        return self._instant(self._local(self.as_of).replace(hour=0, minute=0, second=0, microsecond=0))

    def local_date(self) -> dt.date:
        return self._local(self.as_of).date()

    # the job's standard windows ------------------------------------------
    def baseline_bounds(self) -> tuple[dt.datetime, dt.datetime]:
        """[as_of - 1 calendar month, midnight of as_of's day], both inclusive."""
        return self.months_back(1), self.day_start()

    def first_run_start(self) -> dt.datetime:
        return self.minus(dt.timedelta(minutes=5))

    def freshness_floor(self) -> dt.datetime:
        return self.minus(dt.timedelta(days=1))

    def with_as_of(self, as_of: dt.datetime) -> RunClock:
        return RunClock(as_of, self.zone)


def ts_lit(t: dt.datetime) -> Column:
    """A timestamp literal: TIMESTAMP for aware instants, TIMESTAMP_NTZ for naive times."""
    if t.tzinfo is None:
        return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(t.astimezone(UTC))


def local_date(ts: Column, zone: str | None) -> Column:
    """The calendar date of an instant in ``zone``, independent of the session zone."""
    if zone is None:
        return ts.cast("date")
    wall_micros = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.date_from_unix_date(F.floor(wall_micros / F.lit(MICROS_PER_DAY)).cast("int"))


def between(ts: Column, lo: dt.datetime | None, hi: dt.datetime | None) -> Column:
    """Inclusive range test; a null time never qualifies."""
    cond = ts.isNotNull()
    if lo is not None:
        cond = cond & (ts >= ts_lit(lo))
    if hi is not None:
        cond = cond & (ts <= ts_lit(hi))
    return cond


def collect_time(df, column: str) -> dt.datetime | None:
    """Collect one timestamp value exactly: an aware UTC instant for TIMESTAMP,
    a naive time for TIMESTAMP_NTZ (never shifted by the Python process zone)."""
    from pyspark.sql.types import TimestampNTZType

    if isinstance(df.schema[column].dataType, TimestampNTZType):
        row = df.select(column).first()
        return None if row is None else row[0]
    row = df.select(F.unix_micros(F.col(column)).alias("us")).first()
    if row is None or row.us is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=row.us)


def cursor_from_text(text: Column) -> Column:
    """A poll position saved as ISO-8601 text (as older jobs wrote it), as a typed
    instant at full precision. Text with an offset (``...+00:00`` or ``Z``) is
    exact; text without one is read in the session zone."""
    return F.to_timestamp(text)
