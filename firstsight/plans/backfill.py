"""Backfill of the first-seen rule over a range of days, and rule tuning by day.

For each day d (in the run zone) with midnight m, a pair is new on d when it
occurs on d and not in [m - 1 calendar month, m). Rather than running one
detection per day, the job rolls the events up once per (pair, day) and, per
pair, compares each day with the pair's previous active day: the pair was
known on d exactly when that previous day's last event is at or after
m - 1 month. The rollup bounds each pair's window partition by the number of
days, so even a pair holding a third of all rows is a few dozen rows there.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstsight.functions.time import RunClock, local_date
from firstsight.operators.windows import time_window
from firstsight.plans.detection import Detection
from firstsight.plans.mail import MAIL_ALERT_COLUMNS, mail_rows
from firstsight.plans.schedule import RUN_ZONE
from firstsight.sources.rules import class_columns
from firstsight.sources.store import state_root
from firstsight.sources.tables import EVENT_TIME, as_lake


def day_calendar(spark: SparkSession, first: dt.date, last: dt.date, zone: str) -> DataFrame:
    """One row per day: its start (local midnight) and the start of its month
    of history. One row per day of the range, so it is broadcast."""
    rows = []
    d = first
    while d <= last:
        clock = RunClock.at(dt.datetime.combine(d, dt.time()), zone)
        rows.append((d, clock.as_of, clock.months_back(1)))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "day date, day_start timestamp, known_from timestamp")


def daily_firsts(rows: DataFrame, calendar: DataFrame, first: dt.date, last: dt.date, zone: str,
                 key: list[str], target: str, context: list[str], name: str) -> DataFrame:
    """One row per (day, key new that day) with the context of its earliest row."""
    order = sorted(context)
    parts = [F.col(EVENT_TIME).alias(EVENT_TIME)]
    for c in order:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    per_day = (
        rows.where(F.col(target).isNotNull())
        .withColumn("day", local_date(F.col(EVENT_TIME), zone))
        .groupBy(*key, "day")
        .agg(F.min(F.struct(*parts)).alias("_pick"), F.max(EVENT_TIME).alias("_last"))
    )
    prev_last = F.lag("_last").over(Window.partitionBy(*key).orderBy("day"))
    marked = per_day.withColumn("_prev_last", prev_last).where(F.col("day").between(F.lit(first), F.lit(last)))
    fresh = marked.join(F.broadcast(calendar), "day").where(
        F.col("_prev_last").isNull() | (F.col("_prev_last") < F.col("known_from")))
    return fresh.select(
        "day", *key, *[F.col(f"_pick.{c}").alias(c) for c in order],
        F.col(f"_pick.{EVENT_TIME}").alias(EVENT_TIME), F.lit(name).alias("anomaly"))


def mail_daily_firsts(spark: SparkSession, data: str, first: str = "2026-03-01", last: str = "2026-03-31",
                      zone: str = RUN_ZONE) -> DataFrame:
    """EM1's new keys for each day of the range, as a plan; none if EM1 is not valid."""
    lake = as_lake(spark, data)
    det = Detection.load(spark, lake, RunClock.at(last, zone), cursors=None)
    if not det.has_rule("EM1"):
        return det.empty_alerts(MAIL_ALERT_COLUMNS).select(F.lit(None).cast("date").alias("day"), *MAIL_ALERT_COLUMNS)
    rule = det.rule("EM1")
    context = [c for c in MAIL_ALERT_COLUMNS if c not in (*rule.fields, EVENT_TIME, "anomaly")]
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    calendar = day_calendar(spark, d0, d1, zone)
    lo = RunClock.at(dt.datetime.combine(d0, dt.time()), zone).months_back(1)
    hi = RunClock.at(dt.datetime.combine(d1 + dt.timedelta(days=1), dt.time()), zone).as_of
    rows = time_window(mail_rows(lake), lo, hi).where(F.col(EVENT_TIME) < F.lit(hi))
    out = daily_firsts(rows, calendar, d0, d1, zone, list(rule.fields), rule.target_field, context, rule.name)
    return out.select("day", *MAIL_ALERT_COLUMNS)


def mail_daily_firsts_backfill(spark: SparkSession, data: str, first: str = "2026-03-01", last: str = "2026-03-31",
                               zone: str = RUN_ZONE, state_dir: str | None = None) -> DataFrame:
    """Backfill EM1 over a range of days, written partitioned by day; rerunning
    a day replaces only that day's partition. Every day gets a row without an
    anomaly, so a day that no longer has alerts is replaced as well."""
    path = f"{state_root(spark, state_dir)}/daily_firsts"
    days = day_calendar(spark, dt.date.fromisoformat(first), dt.date.fromisoformat(last), zone).select("day")
    (mail_daily_firsts(spark, data, first, last, zone).unionByName(days, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return spark.read.parquet(path).where("anomaly is not null").select("day", *MAIL_ALERT_COLUMNS)


def rule_alert_volume_daily(spark: SparkSession, data: str, first: str = "2026-03-01", last: str = "2026-03-31",
                            zone: str = RUN_ZONE) -> DataFrame:
    """EM1 alerts and distinct senders per day of the range, zeros included."""
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    counts = mail_daily_firsts(spark, data, first, last, zone).groupBy("day").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("sender_address").alias("senders"))
    days = day_calendar(spark, d0, d1, zone).select("day")
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("senders", F.lit(0)).cast("bigint").alias("senders"))


def rule_alert_volume_by_rule(spark: SparkSession, data: str, first: str = "2026-03-01", last: str = "2026-03-31",
                              zone: str = RUN_ZONE) -> DataFrame:
    """Rule tuning for every list rule: per day of the range, rule and product,
    how many keys were new that day (against the preceding calendar month of the
    product's own events) and for how many distinct subjects; zeros included.
    Each product's tables are read once for all its rules."""
    lake = as_lake(spark, data)
    det = Detection.load(spark, lake, RunClock.at(last, zone), cursors=None)
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    calendar = day_calendar(spark, d0, d1, zone)
    lo = RunClock.at(dt.datetime.combine(d0, dt.time()), zone).months_back(1)
    hi = RunClock.at(dt.datetime.combine(d1 + dt.timedelta(days=1), dt.time()), zone).as_of
    outs, grid = [], []
    for cls in sorted({r.anomaly_class for r in det.rules}):
        for product, tables in sorted(det.classes.get(cls).products.items() if cls in det.classes else []):
            rules = [r for r in det.class_rules(cls) if r.type == "listlike" and det.runnable(r, product)]
            if not rules:
                continue
            grid += [(r.rule_code, product) for r in rules]
            cols, _ = class_columns(rules, cls)
            rows = reduce(DataFrame.unionByName, [
                time_window(lake.table(t.table, t.database).where(t.condition()), lo, hi)
                .where(F.col(EVENT_TIME) < F.lit(hi)).select(*cols, EVENT_TIME) for t in tables])
            fresh = daily_firsts(det.expand_by_rule(rows, rules), calendar, d0, d1, zone,
                                 ["rule_code", "key"], "target", ["target"], "new")
            outs.append(fresh.withColumn("product", F.lit(product)))
    per_day = reduce(DataFrame.unionByName, outs).groupBy("day", "rule_code", "product").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("target").alias("subjects"))
    # Every (day, rule, product) cell, zeros included: bounded by the range and the rule sheet.
    days = [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]
    cells = spark.createDataFrame([(d, code, product) for d in days for code, product in grid],
                                  "day date, rule_code string, product string")
    return cells.join(per_day, ["day", "rule_code", "product"], "left").select(
        "day", "rule_code", "product", F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("subjects", F.lit(0)).cast("bigint").alias("subjects"))
