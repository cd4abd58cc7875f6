"""A month of behaviour kept up to date night by night.

Each run reads only the events that arrived since the run before, reduces them to one row
per combination and event day, and stores those under the run's own date. The month up to
any midnight is then a sum over stored days. Late events count by their own time, and a
run repeated after a failure replaces what it had stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.keys import key_array
from firstsight.functions.time import MICROS_PER_DAY, RunClock, local_date, ts_lit
from firstsight.plans.schedule import MERGE_NIGHTS, RUN_ZONE
from firstsight.sources.catalog import load_plan
from firstsight.sources.rules import class_columns
from firstsight.sources.store import remove_folder, state_root, stores_folder
from firstsight.sources.tables import EVENT_TIME, INGEST_TIME, Lake, as_lake

COMBINATION = ["anomaly_class", "product", "fields", "values"]
SCHEMA = ("anomaly_class string, product string, fields array<string>, values array<string>, midnight boolean, "
          "first_occurrence timestamp, last_occurrence timestamp, events bigint, event_day date, run date")


class RollingBaseline:
    """The stored days of all classes with valid rules, under ``root``. Runs happen at
    midnight in ``zone``."""

    def __init__(self, spark: SparkSession, root: str, zone: str = RUN_ZONE):
        self.spark, self.path, self.zone = spark, f"{root}/days", zone
        self.written: set[tuple[dt.date, dt.date]] = set()

    def midnight(self, day: dt.date) -> RunClock:
        return RunClock.at(dt.datetime.combine(day, dt.time()), self.zone)

    def days(self) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], SCHEMA)

    def arrivals(self, lake: Lake, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
        """The combinations of the rows ingested from ``since`` up to ``until``."""
        rules, classes = load_plan(lake)
        arrived = F.col(INGEST_TIME) < ts_lit(until)
        if since is not None:
            arrived = arrived & (F.col(INGEST_TIME) >= ts_lit(since))
        parts = []
        for cls in sorted({r.anomaly_class for r in rules} & classes.keys()):
            columns, _ = class_columns(rules, cls)
            for table in [t for tables in classes[cls].products.values() for t in tables]:
                rows = lake.table(table.table, table.database).where(table.condition() & arrived & F.col(EVENT_TIME).isNotNull())
                parts.append(rows.select(
                    F.lit(cls).alias("anomaly_class"), F.lit(table.product).alias("product"),
                    F.array(*map(F.lit, columns)).alias("fields"), key_array(columns).alias("values"), EVENT_TIME))
        return reduce(DataFrame.unionByName, parts)

    def run(self, lake: Lake, day: dt.date) -> None:
        """The run at the midnight that begins ``day``: store what arrived since the last one."""
        # One row per earlier run.
        before = self.days().where(F.col("run") < F.lit(day)).agg(F.max("run")).first()[0]
        rows = self.arrivals(lake, None if before is None else self.midnight(before).as_of, self.midnight(day).as_of)
        wall = F.unix_micros(F.from_utc_timestamp(EVENT_TIME, self.zone))
        rows = rows.withColumns({"event_day": local_date(F.col(EVENT_TIME), self.zone), "midnight": wall % MICROS_PER_DAY == 0})
        stored = rows.groupBy(*COMBINATION, "event_day", "midnight").agg(
            F.min(EVENT_TIME).alias("first_occurrence"), F.max(EVENT_TIME).alias("last_occurrence"), F.count(F.lit(1)).alias("events"))
        # What has left the month before it arrived is never needed.
        stored = stored.where(F.col("event_day") >= F.lit(self.oldest(day))).withColumn("run", F.lit(day))
        (stored.hint("rebalance", "event_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_day", "run").parquet(self.path))
        new = self.days().where(F.col("run") == F.lit(day)).select("event_day", "run").distinct().collect()
        self.written |= {tuple(r) for r in new}

    def oldest(self, day: dt.date) -> dt.date:
        """The first day of the month that ends where ``day`` begins."""
        clock = self.midnight(day)
        return clock.with_as_of(clock.months_back(1)).local_date()

    def month(self, day: dt.date) -> DataFrame:
        """One row per combination seen in the month up to the midnight that begins ``day``,
        both ends included."""
        event = F.col("event_day")
        kept = (event >= F.lit(self.oldest(day))) & ((event < F.lit(day)) | ((event == F.lit(day)) & F.col("midnight")))
        return self.days().where(kept & (F.col("run") <= F.lit(day))).groupBy(*COMBINATION).agg(
            F.min("first_occurrence").alias("first_occurrence"), F.max("last_occurrence").alias("last_occurrence"), F.sum("events").alias("events"))

    def forget(self, day: dt.date) -> None:
        """Delete the days that have left the month, as far as this object stored them; a
        read of the month never touches the others."""
        for event_day, run in sorted(self.written):
            if event_day < self.oldest(day):
                remove_folder(self.spark, f"{self.path}/event_day={event_day}/run={run}")
                self.written.discard((event_day, run))


def baseline_daily_merge(spark: SparkSession, data: str, nights: Sequence[str] = MERGE_NIGHTS, zone: str = RUN_ZONE,
                         state_dir: str | None = None) -> DataFrame:
    """The nightly runs one after the other, and the month of behaviour after the last."""
    lake = as_lake(spark, data)
    store = RollingBaseline(spark, f"{stores_folder(state_root(spark, state_dir))}/rolling", zone)
    days = [dt.date.fromisoformat(night) for night in nights]
    for day in days:
        store.run(lake, day)
        store.forget(day)
    return store.month(days[-1]).select(
        "anomaly_class", "product", F.map_from_arrays("fields", "values").alias("combination"), "first_occurrence", "last_occurrence", "events")
