"""The run these jobs are configured for.

Each job takes ``as_of`` and ``zone``; the defaults below are the scheduled run
the registered jobs execute, so a call with only ``(spark, data)`` is
reproducible. A scheduler passes its own trigger time instead.
"""

from __future__ import annotations

from firstsight.functions.time import RunClock

RUN_ZONE = "Europe/Moscow"
RUN_AS_OF = "2026-03-31 23:30:00"
# When the baseline job runs in the night before.
BASELINE_AS_OF = "2026-03-31 01:00:00"

# Stages of the day's resumed polls (UTC), as the scheduler triggers them.
POLL_TIMES_UTC = (
    "2026-03-31 10:00:00",
    "2026-03-31 12:00:00",
    "2026-03-31 14:00:00",
    "2026-03-31 16:00:00",
    "2026-03-31 18:00:00",
    "2026-03-31 20:30:00",
)

# The nights on which the month of behaviour is brought up to date.
MERGE_NIGHTS = tuple(f"2026-03-{day}" for day in range(25, 32))

# The first day that the live job raises alerts for; earlier days teach its baseline.
LIVE_FIRST_DAY = "2026-03-01"

# The shared events table has zoneless times; its run is stated as written.
EVENTS_AS_OF = "2024-01-30 23:59:59"
EVENTS_CURSOR = "2024-01-30 00:00:00"
EVENTS_POLL_TIMES = ("2024-01-30 12:00:00", "2024-01-30 23:59:59")


def scheduled_clock(as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> RunClock:
    return RunClock.at(as_of, zone)
