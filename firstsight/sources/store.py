"""Job state on shared storage: versioned tables and the alert table.

Parquet has no transactional replace, and a job must not overwrite a table it
is reading. A ``VersionedTable`` therefore writes each new content to a fresh
folder and then appends one row to a commit log; readers read the newest
committed version. A crash before the log row leaves the old version current,
so a replace is one commit. Baselines are partitioned Parquet tables.

State lives under the folder the cluster names in ``spark.checkpoint.dir`` (or one
given explicitly). Only a local session without one gets a temporary folder.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from firstsight.functions.time import local_date


def state_root(spark: SparkSession, state_dir: str | None = None) -> str:
    """The folder for a job's state: ``state_dir`` if given, else a fresh run
    folder under the session's shared checkpoint folder."""
    if state_dir:
        return state_dir.rstrip("/")
    return f"{_shared_folder(spark).rstrip('/')}/firstsight/run-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="firstsight-"))
    return spark.sparkContext.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared checkpoint folder and read from there."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_shared_folder(df.sparkSession))
    return df.checkpoint()


def stores_folder(root: str) -> str:
    """Where the baseline job keeps its snapshots, under a job's state folder."""
    return f"{root}/stores"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class VersionedTable:
    """A table whose content is replaced atomically, one version per commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def current(self) -> tuple[int, str] | None:
        """(version, folder) of the newest commit, or None before the first. The log
        has a row per commit; only the newest one comes to the Spark driver."""
        log = _read_or_none(self.spark, self.log_path)
        newest = None if log is None else log.agg(F.max(F.struct("version", "path"))).first()[0]
        return None if newest is None else (newest.version, newest.path)

    def has_tag(self, tag: str) -> bool:
        """Whether a commit was recorded with ``tag`` (for example a poll's time)."""
        log = _read_or_none(self.spark, self.log_path)
        return log is not None and not log.where(F.col("tag") == tag).isEmpty()

    def read(self, schema: StructType | str | None = None) -> DataFrame | None:
        cur = self.current()
        if cur is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(cur[1])

    def commit(self, df: DataFrame, partition_by: tuple[str, ...] = (), tag: str | None = None) -> int:
        """Write ``df`` as the new content, then record the commit."""
        cur = self.current()
        version = 1 if cur is None else cur[0] + 1
        path = f"{self.root}/version-{version:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, tag)], "version bigint, path string, tag string")
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version


class BaselineStore:
    """A class's stored behaviour: one Parquet table partitioned by class, product and
    day, so a read of one day's snapshot touches that day's files only.

    A day written again replaces that day's partitions and no others; a job that is reading
    that day just then fails and has to be run again. Days have the
    columns that the rules of their day needed; a column that a day lacks reads as null."""

    PARTITIONS = ("anomaly_class", "product", "snapshot_date")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/snapshots"
        #: Rows appended by earlier jobs, one per combination.
        self.compacted = VersionedTable(spark, f"{root}/compacted")
        self.written: set[tuple[str, str, dt.date]] = set()

    def read(self, anomaly_class: str | None = None, day: dt.date | None = None) -> DataFrame | None:
        """The stored rows, of one class or day if given; None before the first snapshot."""
        try:
            rows = self.spark.read.option("mergeSchema", True).parquet(self.path)
        except AnalysisException:
            return None
        rows = rows.withColumns({"anomaly_class": F.col("anomaly_class").cast("string"), "product": F.col("product").cast("string"),
                                 "snapshot_date": F.col("snapshot_date").cast("date")})
        if anomaly_class is not None:
            rows = rows.where(F.col("anomaly_class") == anomaly_class)
        if day is not None:
            rows = rows.where(F.col("snapshot_date") == F.lit(day))
        return rows.where("first_occurrence is not null")

    def columns(self, anomaly_class: str, day: dt.date) -> set[str]:
        """The columns that a class's rows of ``day`` were stored with. One job writes a
        day, so any of its files tells."""
        rows = self.read(anomaly_class, day)
        first = None if rows is None else rows.select(F.input_file_name()).first()
        return set() if first is None else set(self.spark.read.parquet(unquote(first[0])).columns)

    def partitions(self, anomaly_class: str) -> set[tuple[str, str, dt.date]]:
        """The stored (class, product, day) partitions of a class: one per product and day."""
        rows = self.read(anomaly_class)
        return set() if rows is None else {tuple(r) for r in rows.select(*self.PARTITIONS).distinct().collect()}

    def write_snapshot(self, snapshots: dict[str, DataFrame], anomaly_class: str, day: dt.date) -> None:
        """Store a class's snapshot of ``day`` (one DataFrame per product), replacing
        any earlier snapshot of that class and day."""
        rows = reduce(DataFrame.unionByName, snapshots.values())
        # A product that is no longer there leaves a row without times, which no read returns.
        stale = {p for p in self.partitions(anomaly_class) if p[2] == day and p[1] not in snapshots}
        if stale:
            gone = self.spark.createDataFrame(sorted(stale), "anomaly_class string, product string, snapshot_date date")
            rows = rows.unionByName(gone, allowMissingColumns=True)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.PARTITIONS).parquet(self.path))
        self.written |= {(anomaly_class, product, day) for product in snapshots}

    def newest_day(self, anomaly_class: str, until: dt.date) -> dt.date | None:
        """The day of a class's newest snapshot that is not after ``until``."""
        return max((day for _, _, day in self.partitions(anomaly_class) if day <= until), default=None)

    def expire(self, anomaly_class: str, keep_days: int = 1) -> set[tuple[str, str, dt.date]]:
        """Delete what is ``keep_days`` or more older than the newest day of its product.
        Only partitions that this object wrote are deleted. Older runs' partitions are
        returned, for the storage's own lifecycle rules; polls never read them."""
        stored = self.partitions(anomaly_class)
        newest = {p[1]: max(q[2] for q in stored if q[1] == p[1]) for p in stored}
        old = {p for p in stored if p[2] <= newest[p[1]] - dt.timedelta(days=keep_days)}
        mine = old & self.written
        if mine:
            files = self.read(anomaly_class).select(*self.PARTITIONS, F.input_file_name().alias("file")).groupBy(*self.PARTITIONS).agg(F.min("file")).collect()
            for *part, file in files:
                if tuple(part) in mine:
                    remove_folder(self.spark, unquote(file).rpartition("/")[0])
        self.written -= mine
        return old - mine


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job has written in this run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def class_store(spark: SparkSession, stores: str, anomaly_class: str, table: str | None) -> BaselineStore:
    """The store that a class's baseline job writes and its polls read: named like the
    stored baseline of the source map, or like the class where none is configured."""
    return BaselineStore(spark, f"{stores}/{table or anomaly_class}")


class AlertTable:
    """Append-only alert table with idempotent appends: an alert whose ``uuid``
    is already stored is skipped, so replaying a poll adds nothing.

    Alerts are stored by UTC day of their time. Given the time range the new
    alerts fall in (a poll's window), the duplicate check reads only those
    days' partitions, not the whole history."""

    DAY = "alert_day"

    def __init__(self, spark: SparkSession, root: str, time_col: str = "timestamp"):
        self.spark = spark
        self.path = root.rstrip("/")
        self.time_col = time_col

    def read(self, schema: StructType | str | None = None) -> DataFrame | None:
        df = _read_or_none(self.spark, self.path)
        if df is None:
            # No alert stored yet: the (hidden) schema folder gives the columns.
            df = _read_or_none(self.spark, f"{self.path}/_schema")
        if df is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return df.drop(self.DAY)

    def append(self, alerts: DataFrame, id_col: str = "uuid", since=None, until=None) -> None:
        """Store the alerts not stored yet. ``since``/``until`` (instants) bound
        the alerts' times and limit the duplicate check to those days."""
        new = alerts.withColumn(self.DAY, local_date(alerts[self.time_col], "UTC")).dropDuplicates([self.DAY, id_col])
        stored = _read_or_none(self.spark, self.path)
        if stored is not None:
            if since is not None and until is not None:
                first, last = (t.astimezone(dt.timezone.utc).date() for t in (since, until))
                stored = stored.where(stored[self.DAY].between(F.lit(first), F.lit(last)))
            new = new.join(stored.select(self.DAY, id_col), [self.DAY, id_col], "left_anti")
        if _read_or_none(self.spark, f"{self.path}/_schema") is None:
            new.limit(0).write.mode("errorifexists").parquet(f"{self.path}/_schema")
        new.write.mode("append").partitionBy(self.DAY).parquet(self.path)
