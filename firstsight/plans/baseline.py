"""The baseline job and its store.

Once a day the baseline job rolls a month of a class's events up to one row per
distinct combination of the class's columns, with first and last occurrence,
and writes that day's snapshot to the class's store, partitioned by class,
product and snapshot date. Rerunning a day replaces its snapshot; retention
keeps only the newest day. Polls with
the same state folder take what is known from the newest snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.keys import stable_id
from firstsight.functions.time import RunClock
from firstsight.operators.rollup import occurrence_rollup
from firstsight.operators.windows import baseline_window
from firstsight.plans.mail import MAIL_CLASS, PAIR, mail_rows
from firstsight.plans.schedule import RUN_AS_OF, RUN_ZONE, scheduled_clock
from firstsight.sources.catalog import load_plan
from firstsight.sources.rules import class_columns
from firstsight.sources.store import BaselineStore, class_store, state_root, stores_folder
from firstsight.sources.tables import EVENT_TIME, Lake, as_lake

SNAPSHOT_PARTITIONS = ("anomaly_class", "product", "snapshot_date")
MAIL_COMBINATION = ["sender_address", "recipient_address", "server_hostname", "message_id",
                    "client_hostname", "event_id", "device_product"]


def class_snapshots(lake: Lake, clock: RunClock, anomaly_class: str) -> dict[str, DataFrame]:
    """A class's baseline snapshot per product: the month's rollup over the
    union of its valid rules' ``req_fields``; a product's tables are pooled."""
    rules, classes = load_plan(lake)
    columns, _ = class_columns(rules, anomaly_class)
    if not columns:
        raise ValueError(f"class {anomaly_class!r} has no valid rules")
    day = clock.local_date()
    out = {}
    for product, tables in sorted(classes[anomaly_class].products.items()):
        rows = reduce(DataFrame.unionByName, [
            baseline_window(lake.table(t.table, t.database).where(t.condition()), clock).select(*columns, EVENT_TIME)
            for t in tables])
        snap = occurrence_rollup(rows, columns, count="events").select(
            *columns, "first_occurrence", "last_occurrence", "events",
            F.lit(anomaly_class).alias("anomaly_class"), F.lit(product).alias("product"),
            F.lit(day).alias("snapshot_date"))
        out[product] = snap.withColumn("uuid", stable_id(*[F.col(c) for c in (*SNAPSHOT_PARTITIONS, *columns)]))
    return out


def store_of(spark: SparkSession, lake: Lake, anomaly_class: str, root: str) -> BaselineStore:
    """The store of a class under a job's state folder."""
    store = load_plan(lake)[1][anomaly_class].store
    return class_store(spark, stores_folder(root), anomaly_class, store and store.table)


def _mail_snapshot_columns(df: DataFrame) -> DataFrame:
    return df.select(*MAIL_COMBINATION, "first_occurrence", "last_occurrence", *SNAPSHOT_PARTITIONS, "uuid")


def mail_baseline_snapshot(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                           state_dir: str | None = None) -> DataFrame:
    """The mail class's daily baseline job: the day's snapshot, written to the
    class's store (a rerun the same day replaces it)."""
    clock = scheduled_clock(as_of, zone)
    lake = as_lake(spark, data)
    store = store_of(spark, lake, MAIL_CLASS, state_root(spark, state_dir))
    store.write_snapshot(class_snapshots(lake, clock, MAIL_CLASS), MAIL_CLASS, clock.local_date())
    return _mail_snapshot_columns(store.read(MAIL_CLASS, clock.local_date()))


def baseline_retention(spark: SparkSession, data: str, zone: str = RUN_ZONE,
                       days: tuple[str, ...] = ("2026-03-30 23:30:00", "2026-03-31 23:30:00"),
                       state_dir: str | None = None) -> DataFrame:
    """Two daily snapshot runs, then one-day retention: only the newest day stays."""
    lake = as_lake(spark, data)
    store = store_of(spark, lake, MAIL_CLASS, state_root(spark, state_dir))
    for as_of in days:
        clock = scheduled_clock(as_of, zone)
        store.write_snapshot(class_snapshots(lake, clock, MAIL_CLASS), MAIL_CLASS, clock.local_date())
    store.expire(MAIL_CLASS, keep_days=1)
    return _mail_snapshot_columns(store.read())


def stored_baseline_rekey(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """The stored mail baseline as EM1's known pairs: re-windowed, and rolled up
    from stored combinations to sender-recipient pairs."""
    stored = as_lake(spark, data).table("mail_baseline")
    return occurrence_rollup(baseline_window(stored, scheduled_clock(as_of, zone)), PAIR)


def compact_mail_baseline(stored: DataFrame) -> DataFrame:
    """One row per stored combination, collapsing the repeats of daily appends."""
    return stored.groupBy(*MAIL_COMBINATION).agg(
        F.min(EVENT_TIME).alias("first_occurrence"), F.max(EVENT_TIME).alias("last_stored"),
        F.count(F.lit(1)).alias("copies"), F.min("uuid").alias("uuid"))


def baseline_store_compact(spark: SparkSession, data: str, state_dir: str | None = None) -> DataFrame:
    """Compact the append-only mail store and commit the result as the store's
    new content in one commit."""
    lake = as_lake(spark, data)
    store = store_of(spark, lake, MAIL_CLASS, state_root(spark, state_dir))
    store.compacted.commit(compact_mail_baseline(lake.table("mail_baseline")))
    return store.compacted.read()


def baseline_store_drift(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Pairs known to only one of the raw and stored month baselines.
    A union and one aggregation: no join, and a hot pair is pre-aggregated."""
    lake = as_lake(spark, data)
    clock = scheduled_clock(as_of, zone)
    raw = baseline_window(mail_rows(lake), clock).select(*PAIR, F.lit(1).alias("_side"))
    stored = baseline_window(lake.table("mail_baseline"), clock).select(*PAIR, F.lit(2).alias("_side"))
    sides = raw.unionByName(stored).groupBy(*PAIR).agg(F.bit_or("_side").alias("_sides"))
    return sides.where(F.col("_sides") != 3).select(
        *PAIR, F.when(F.col("_sides") == 1, F.lit("raw_only")).otherwise(F.lit("store_only")).alias("side"))



def all_classes_baseline_snapshot(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                                  state_dir: str | None = None) -> DataFrame:
    """The daily baseline job for every class with valid rules and a configured
    store: each class's snapshot goes to its own store; the result lists all of
    them with the combination as a map of canonical column to value."""
    lake = as_lake(spark, data)
    clock = scheduled_clock(as_of, zone)
    rules, classes = load_plan(lake)
    root = state_root(spark, state_dir)
    outs = []
    for cls in sorted({r.anomaly_class for r in rules}):
        cs = classes.get(cls)
        if cs is None or cs.store is None:
            continue
        columns, _ = class_columns(rules, cls)
        store = store_of(spark, lake, cls, root)
        store.write_snapshot(class_snapshots(lake, clock, cls), cls, clock.local_date())
        snap = store.read(cls, clock.local_date())
        outs.append(snap.select(
            "anomaly_class", "product",
            F.map_from_arrays(F.array(*[F.lit(c) for c in columns]),
                              F.array(*[F.col(c).cast("string") for c in columns])).alias("combination"),
            "first_occurrence", "last_occurrence", "snapshot_date", "uuid"))
    if not outs:
        return spark.createDataFrame([], "anomaly_class string, product string, combination map<string,string>, "
                                         "first_occurrence timestamp, last_occurrence timestamp, "
                                         "snapshot_date date, uuid string")
    return reduce(DataFrame.unionByName, outs)
