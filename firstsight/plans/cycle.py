"""The jobs as they are deployed: the baseline job fills the stores that the day's polls
read, and the polls take their rules from a sheet file that says where alerts go."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.time import RunClock
from firstsight.plans.baseline import class_snapshots, store_of
from firstsight.plans.detection import LONG_ALERT_COLUMNS
from firstsight.plans.polls import PollState, run_all_rules_poll
from firstsight.plans.schedule import BASELINE_AS_OF, RUN_AS_OF, RUN_ZONE, scheduled_clock
from firstsight.sources.alert_tables import AlertTables
from firstsight.sources.catalog import load_plan
from firstsight.sources.rules import class_columns, read_rule_sheet
from firstsight.sources.store import state_root
from firstsight.sources.tables import Lake, as_lake

log = logging.getLogger(__name__)


def store_baselines(spark: SparkSession, lake: Lake, clock: RunClock, root: str, only: set[str] | None = None) -> None:
    """The baseline job for every class with valid rules (of ``only``, if given): its month
    of behaviour goes to its own store. A second run on the same day replaces that day's rows."""
    rules, classes = load_plan(lake)
    for cls in sorted({r.anomaly_class for r in rules if only is None or r.anomaly_class in only} & classes.keys()):
        snapshots = class_snapshots(lake, clock, cls)
        if snapshots:
            store_of(spark, lake, cls, root).write_snapshot(snapshots, cls, clock.local_date())


def daily_cycle_detect(spark: SparkSession, data: str, baseline_as_of: str = BASELINE_AS_OF, as_of: str = RUN_AS_OF,
                       zone: str = RUN_ZONE, state_dir: str | None = None) -> DataFrame:
    """The night's baseline job, then a poll of all rules that knows only what the job
    stored; all products of a class share its store."""
    lake, root = as_lake(spark, data), state_root(spark, state_dir)
    store_baselines(spark, lake, scheduled_clock(baseline_as_of, zone), root)
    state = PollState(spark, root)
    run_all_rules_poll(spark, lake, scheduled_clock(as_of, zone), state)
    return state.alerts.read().select(*LONG_ALERT_COLUMNS)


def roll_out_rules(spark: SparkSession, data: str | Lake, sheet: DataFrame, baseline_as_of: str = BASELINE_AS_OF,
                   as_of: str = RUN_AS_OF, zone: str = RUN_ZONE, state_dir: str | None = None) -> DataFrame:
    """Put a changed rule ``sheet`` into service on the day that the baseline job has
    already run for, and poll with it. Returns the alerts of the classes whose valid rules
    changed.

    Where the stored rows of such a class lack columns that its rules now need, that day's
    rows are stored again, with those columns. Other classes' stores stay as they are."""
    lake, root = as_lake(spark, data), state_root(spark, state_dir)
    night = scheduled_clock(baseline_as_of, zone)
    before = set(load_plan(lake)[0])
    rules, classes = load_plan(lake.use("anomaly_rules", sheet))
    changed = {r.anomaly_class for r in before ^ set(rules)}
    lacking = {cls for cls in changed & classes.keys()
               if not set(class_columns(rules, cls)[0]) <= store_of(spark, lake, cls, root).columns(cls, night.local_date())}
    store_baselines(spark, lake, night, root, only=lacking)
    state = PollState(spark, root)
    run_all_rules_poll(spark, lake, scheduled_clock(as_of, zone), state)
    return state.alerts.read().select(*LONG_ALERT_COLUMNS).where(F.col("anomaly_class").isin(*changed) if changed else F.lit(False))


def detect_to_tables(spark: SparkSession, data: str | Lake, sheet: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                     state_dir: str | None = None, suffix: str = "", location: str | None = None) -> AlertTables:
    """One poll of all rules of the sheet file ``sheet``, over all sources. Each alert goes
    to the table that its rule names; cursors move once all of them are stored."""
    rows = read_rule_sheet(spark, sheet)
    lake = Lake(spark, data) if isinstance(data, str) else data
    state = PollState(spark, state_root(spark, state_dir))
    state.alerts = AlertTables(spark, rows, suffix, location)
    valid, _ = load_plan(lake.use("anomaly_rules", rows))
    unrouted = state.alerts.unrouted([r.rule_code for r in valid])
    if unrouted:
        log.warning("rules %s name no alert table", ", ".join(unrouted))
    run_all_rules_poll(spark, lake, scheduled_clock(as_of, zone), state)
    return state.alerts
