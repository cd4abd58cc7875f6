"""Catching up after an outage.

A poll skips records that ended a day or more before it runs, since such records are
usually stale copies. After an outage of days the first poll resumes far back, and then
the same test also skips records that were fresh when they arrived. The catch-up tests
those, and only those: each ended less than a day before its own event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.time import MICROS_PER_DAY, ts_lit
from firstsight.operators.detect import novel_keys
from firstsight.operators.windows import time_window
from firstsight.plans.detection import LONG_ALERT_COLUMNS, Detection
from firstsight.plans.polls import PollState, store_alerts
from firstsight.plans.schedule import RUN_AS_OF, RUN_ZONE, scheduled_clock
from firstsight.sources.catalog import SourceTable
from firstsight.sources.store import checkpointed, state_root
from firstsight.sources.tables import END_TIME, EVENT_TIME, Lake, as_lake


class SkippedRows(Detection):
    """Detection over the records that a poll with the same cursors skips although a
    timely poll would have tested them. What is known is the same as for that poll."""

    def table_recent(self, st: SourceTable, columns: list[str]) -> DataFrame:
        rows = time_window(self.events(st), self.window_start(st), self.clock.as_of)
        rows = rows.where(F.col(END_TIME) <= ts_lit(self.clock.freshness_floor()))
        fresh_then = F.unix_micros(EVENT_TIME) - F.unix_micros(END_TIME) < MICROS_PER_DAY
        return rows.where(fresh_then).select(*columns, EVENT_TIME)


def outage_catch_up(spark: SparkSession, data: str | Lake, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                    state_dir: str | None = None) -> DataFrame:
    """The first poll after an outage, with the list alerts that its freshness test loses.

    Both kinds of alerts are stored before any cursor moves, so a run that fails halfway
    can be repeated and stores nothing twice. Returns the otherwise lost alerts: keys that
    are neither known nor flagged by the poll itself, at their earliest skipped record.
    """
    lake, clock = as_lake(spark, data), scheduled_clock(as_of, zone)
    state = PollState(spark, state_root(spark, state_dir))
    old = state.saved_cursors(lake.table("poll_cursors"))
    poll = Detection.load(spark, lake, clock, cursors=old, stores=state.stores, keep=checkpointed)
    alerts = checkpointed(poll.all_alerts())
    skipped = SkippedRows.load(spark, lake, clock, cursors=old, stores=state.stores)
    skipped.rules = [r for r in skipped.rules if r.type == "listlike"]

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_values", F.map_values("key"))

    lost = checkpointed(novel_keys(keyed(skipped.all_alerts()), keyed(alerts), ["rule_code", "product", "_values"]).select(*LONG_ALERT_COLUMNS))
    store_alerts(state, poll, alerts.unionByName(lost))
    state.cursors.commit(poll.new_cursors(old))
    return lost
