"""Detection that keeps running: every event table read as one lasting stream.

Each day's arrivals are tested against the month before that day's midnight, as it was
known at midnight. Spark reduces every micro-batch to one row per key and event day and
writes it to the job's memory of behaviour, partitioned by event day and batch. A day's
baseline is a range of those partitions, so it renews itself at midnight, and a key's rows
of one day collapse into one however busy the key is.

The alerts of the days that a batch touches are worked out anew from that memory and
replace those days' partitions. So it does not matter how rows fall into batches, whether
one table lags behind another, or how often a batch is replayed after a failure.

Behaviour that has left the month of every day to come is dropped as the days pass. The
job removes only partitions that it wrote since it was started; older ones are no longer
read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firstsight.functions.keys import key_array
from firstsight.functions.time import MICROS_PER_DAY, RunClock, local_date, minus_months
from firstsight.plans.detection import Detection
from firstsight.plans.schedule import LIVE_FIRST_DAY, RUN_AS_OF, RUN_ZONE
from firstsight.sources.catalog import SourceTable
from firstsight.sources.rules import class_columns
from firstsight.sources.store import remove_folder, state_root
from firstsight.sources.tables import END_TIME, EVENT_TIME, INGEST_TIME, Lake
from firstsight.streaming.detect_stream import event_stream

KEY = ["anomaly_class", "product", "rule_code", "key"]
SEEN_SCHEMA = ("anomaly_class string, product string, rule_code string, key array<string>, day date, midnight boolean, "
               "new timestamp, event_day date, batch bigint")
ALERT_SCHEMA = "anomaly_class string, product string, rule_code string, anomaly string, key map<string,string>, timestamp timestamp, day date"


def month_before(day: Column) -> Column:
    """The first day of the month of behaviour that ``day`` is compared with."""
    return F.add_months(day, -1)


class LiveDetection:
    """All list rules over all event tables, as one streaming query.

    ``root`` keeps the checkpoint, the memory and the alerts; a job started again with
    the same ``root`` goes on where the last one stopped. Days before ``first_day`` only
    teach the baseline."""

    def __init__(self, spark: SparkSession, data: str | Lake, root: str, first_day: dt.date, zone: str = RUN_ZONE):
        self.spark, self.root, self.first_day, self.zone = spark, root.rstrip("/"), first_day, zone
        self.det = Detection.load(spark, data, RunClock.at(RUN_AS_OF, zone), cursors=None)
        self.rules = [r for r in self.det.rules if r.type == "listlike"]
        #: Partitions of the memory written since the start, and the last day of their arrivals.
        self.written: dict[tuple[dt.date, int], dt.date] = {}

    # ------------------------------------------------------------- one stream
    def keys(self, st: SourceTable, rows: DataFrame) -> DataFrame:
        """The keys of a table's rows for every rule of its class, with ``new``, the event
        time, where the row is fresh enough to raise an alert."""
        rules = [r for r in self.rules if r.anomaly_class == st.anomaly_class and self.det.runnable(r, st.product)]
        fresh = F.col(END_TIME) > F.col(INGEST_TIME) - F.expr("INTERVAL 1 DAY")
        per_rule = F.array(*[F.struct(
            F.lit(r.rule_code).alias("rule_code"), key_array(r.fields).alias("key"),
            F.when(fresh & F.col(r.target_field).isNotNull(), F.col(EVENT_TIME)).alias("new")) for r in rules])
        wall = F.unix_micros(F.from_utc_timestamp(EVENT_TIME, self.zone))
        return rows.where(st.condition() & F.col(EVENT_TIME).isNotNull()).select(
            F.lit(st.anomaly_class).alias("anomaly_class"), F.lit(st.product).alias("product"), F.inline(per_rule),
            local_date(F.col(INGEST_TIME), self.zone).alias("day"), local_date(F.col(EVENT_TIME), self.zone).alias("event_day"),
            (wall % MICROS_PER_DAY == 0).alias("midnight"))

    def stream(self, streams: dict[str, DataFrame] | None = None, files_per_batch: int = 1000) -> DataFrame:
        """The keys of all polled tables; ``streams`` replaces the sources of the tables it names."""
        parts = []
        for st in self.det.polled_tables():
            columns, _ = class_columns(self.rules, st.anomaly_class)
            if columns and any(self.det.runnable(r, st.product) for r in self.rules if r.anomaly_class == st.anomaly_class):
                source = (streams or {}).get(st.table)
                parts.append(self.keys(st, event_stream(self.spark, self.det.lake, st, files_per_batch) if source is None else source))
        if not parts:
            raise ValueError("no list rule can run on any event table")
        return reduce(DataFrame.unionByName, parts)

    def start(self, every: str = "5 minutes", **sources) -> StreamingQuery:
        """Start the job. It takes up new data ``every`` so often until it is stopped."""
        return (self.stream(**sources).writeStream.foreachBatch(self.take).trigger(processingTime=every)
                .option("checkpointLocation", f"{self.root}/checkpoint").start())

    # -------------------------------------------------------------- one batch
    def take(self, rows: DataFrame, batch: int) -> None:
        """Remember a batch's keys, then renew the alerts of the days it touches."""
        reduced = rows.groupBy(*KEY, "day", "event_day", "midnight").agg(F.min("new").alias("new"))
        (reduced.withColumn("batch", F.lit(batch).cast("long")).hint("rebalance", "event_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_day", "batch").parquet(f"{self.root}/seen"))
        # One row per event day of the batch.
        parts = self.seen().where(F.col("batch") == batch).groupBy("event_day").agg(F.min("day").alias("first"), F.max("day").alias("last")).collect()
        if not parts:
            return
        self.written.update({(p.event_day, batch): p.last for p in parts})
        self.renew_alerts(max(self.first_day, min(p.first for p in parts)))
        self.forget(max(p.last for p in parts))

    def seen(self) -> DataFrame:
        return self.spark.read.schema(SEEN_SCHEMA).parquet(f"{self.root}/seen")

    def novel(self, since: dt.date) -> DataFrame:
        """``(day, *KEY, timestamp)`` of every key that was new on a day from ``since`` on.

        A key is known on a day if a row of it arrived before that day and its event lies
        in the month up to midnight, both ends included. Where a product has no such row
        at all, its baseline is missing and nothing is new."""
        seen = self.seen().where(F.col("event_day") >= F.lit(minus_months(dt.datetime.combine(since, dt.time()), 1).date()))
        new = (self.seen().where((F.col("day") >= F.lit(since)) & F.col("new").isNotNull())
               .groupBy("day", *KEY).agg(F.min("new").alias(EVENT_TIME)).alias("n"))

        def in_month(known: str) -> Column:
            event, midnight, day = F.col(f"{known}.event_day"), F.col(f"{known}.midnight"), F.col("n.day")
            return ((F.col(f"{known}.learned") < day) & (event >= month_before(day))
                    & ((event < day) | ((event == day) & midnight)))

        def learned(by: list[str]) -> DataFrame:
            return seen.groupBy(*by, "event_day", "midnight").agg(F.min("day").alias("learned"))

        known, any_known = learned(KEY).alias("k"), learned(KEY[:2]).alias("p")
        out = new.join(known, reduce(Column.__and__, [F.col(f"n.{c}") == F.col(f"k.{c}") for c in KEY]) & in_month("k"), "left_anti")
        # A row per product and pair of days.
        return out.join(F.broadcast(any_known), reduce(Column.__and__, [F.col(f"n.{c}") == F.col(f"p.{c}") for c in KEY[:2]]) & in_month("p"), "left_semi")

    def renew_alerts(self, since: dt.date) -> None:
        """Replace the alerts of all days from ``since`` on that had arrivals."""
        # One row per rule.
        meta = self.spark.createDataFrame([(r.rule_code, r.name, list(r.fields)) for r in self.rules], "rule_code string, anomaly string, names array<string>")
        alerts = self.novel(since).join(F.broadcast(meta), "rule_code").withColumn("key", F.map_from_arrays("names", "key"))
        # A row without a rule for each day replaces alerts that no longer hold.
        days = self.seen().where(F.col("day") >= F.lit(since)).select("day").distinct()
        (alerts.select("anomaly_class", "product", "rule_code", "anomaly", "key", EVENT_TIME, "day")
         .unionByName(days, allowMissingColumns=True).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{self.root}/alerts"))

    def forget(self, today: dt.date) -> None:
        """Remove behaviour that no day after ``today`` is compared with."""
        oldest = minus_months(dt.datetime.combine(today, dt.time()), 1).date()
        for (event_day, batch), last in sorted(self.written.items()):
            if event_day < oldest and last < today:
                remove_folder(self.spark, f"{self.root}/seen/event_day={event_day}/batch={batch}")
                del self.written[event_day, batch]

    def alerts(self) -> DataFrame:
        """All alerts so far, one per day, rule, product and key."""
        return self.spark.read.schema(ALERT_SCHEMA).parquet(f"{self.root}/alerts").where("rule_code is not null")


def live_detect_stream(spark: SparkSession, data: str, first_day: str = LIVE_FIRST_DAY, zone: str = RUN_ZONE,
                       state_dir: str | None = None) -> DataFrame:
    """The live job over all tables, stopped once it has taken up everything there is:
    per day, the keys that arrived and were not known at its midnight."""
    job = LiveDetection(spark, data, state_root(spark, state_dir), dt.date.fromisoformat(first_day), zone)
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return job.alerts().select("day", "anomaly_class", "product", "rule_code", "anomaly", "key", EVENT_TIME)
