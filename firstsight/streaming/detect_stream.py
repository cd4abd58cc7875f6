"""Continuous detection with Structured Streaming.

Each event table is read as a file stream with its own checkpoint. The
per-key statistics (earliest qualifying row, row count) are a streaming
aggregation, so Spark keeps them in its state store and, in update mode, hands
each micro-batch only the keys that changed. ``foreachBatch`` writes those
changes into the batch's own partition of a change table with a dynamic
partition overwrite: a batch replayed after a failure overwrites its own
partition, so nothing is applied twice, and the write is proportional to the
changes, not to the state. The sink is the change table reduced per key
(earliest row, largest count). The earliest row wins however rows fall into
batches or how late they arrive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from firstsight.operators.detect import earliest_rows, known_among, novel_keys
from firstsight.operators.joins import anti_join_null_safe
from firstsight.operators.windows import freshness_guard, time_window
from firstsight.plans.detection import Detection
from firstsight.sources.catalog import SourceTable
from firstsight.sources.events import EVENT_SCHEMAS
from firstsight.sources.rules import class_columns
from firstsight.sources.store import VersionedTable
from firstsight.sources.tables import EVENT_TIME, Lake

BATCH = "batch_id"


def event_stream(spark: SparkSession, lake: Lake, st: SourceTable, files_per_batch: int = 1000) -> DataFrame:
    """A stream over one event table: a Parquet file, a folder of files that
    grows, or a catalog table. Other readers have no stream of their own; pass
    one to the job."""
    if lake.reader is not None:
        raise ValueError(f"pass a stream for {st.table}: its reader can only read it as a batch")
    if lake.catalog:
        return spark.readStream.table(f"{st.database}.{st.table}" if st.database else st.table)
    # As a pattern, the path may be a single file as well as a folder.
    path = lake.path(st.table)
    return (spark.readStream.schema(EVENT_SCHEMAS[st.table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def _checkpoint(root: str, st: SourceTable) -> str:
    """One checkpoint per class, product and table: two products may share a table."""
    name = "-".join((st.anomaly_class, st.product, st.table))
    return f"{root}/checkpoint-{st.table}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def _qualify(det: Detection, st: SourceTable, rows: DataFrame) -> DataFrame:
    rows = time_window(rows.where(st.condition()), det.window_start(st), det.clock.as_of)
    return freshness_guard(rows, det.clock) if det.freshness else rows


def write_changes(changes: DataFrame, path: str, epoch: int, partitions: Sequence[str] = ()) -> None:
    """Write one micro-batch's changed keys into its own partition; a replay of
    the batch replaces exactly that partition."""
    (changes.withColumn(BATCH, F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, BATCH).parquet(path))


def _read_changes(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_rule(spark: SparkSession, det: Detection, rule_code: str, root: str,
                stream: DataFrame | None = None, columns: Sequence[str] | None = None,
                streams: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run a list rule continuously over every table of every product of its
    class (one stream and checkpoint per table) until the available input is
    consumed; return the sink, one row per (product, novel key).

    ``stream`` replaces the source of a single-table rule, ``streams`` maps
    table names to sources; by default each table is read as a file stream."""
    rule = det.rule(rule_code)
    key = list(rule.fields)
    recent_cols, _ = class_columns(det.rules, rule.anomaly_class)
    context = [c for c in recent_cols if c not in key]
    changes_path = f"{root}/changes"
    sources = [(product, st) for product, tables in sorted(det.classes[rule.anomaly_class].products.items())
               for st in tables if det.runnable(rule, product)]
    for product, st in sources:
        known = det.known(rule.anomaly_class, product, key)
        baseline_empty = known.isEmpty()
        src = (stream if stream is not None and len(sources) == 1
               else (streams or {}).get(st.table) or event_stream(spark, det.lake, st))
        rows = _qualify(det, st, src).where(F.col(rule.target_field).isNotNull()).select(*recent_cols, EVENT_TIME)
        per_key = earliest_rows(rows, key, context)

        def merge(batch: DataFrame, epoch: int, known=known, empty=baseline_empty, product=product, st=st) -> None:
            fresh = novel_keys(batch, known, key)
            if empty:
                fresh = fresh.where(F.lit(False))
            tagged = fresh.withColumn("product", F.lit(product)).withColumn("table_name", F.lit(st.table))
            write_changes(tagged, changes_path, epoch, ["product", "table_name"])

        _run(per_key.writeStream.outputMode("update").foreachBatch(merge), _checkpoint(root, st))
    changes = _read_changes(spark, changes_path)
    if changes is None:
        product, st = sources[0]
        empty = earliest_rows(_qualify(det, st, det.lake.table(st.table, st.database)).select(*recent_cols, EVENT_TIME),
                              key, context)
        changes = spark.createDataFrame([], empty.schema).withColumn("product", F.lit(None).cast("string"))
    out = earliest_rows(changes, ["product", *key], context).withColumn("anomaly", F.lit(rule.name))
    out = out.select("product", *key, *context, EVENT_TIME, "anomaly")
    return out.select(*columns) if columns else out


def stream_all_rules(spark: SparkSession, det: Detection, root: str,
                     streams: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every valid rule over every polled table, each table a stream with its
    own checkpoint and state; the alert sink, keyed by (rule_code, product, key),
    is refreshed from the per-table key statistics."""
    changes_path = f"{root}/key_stats"
    for st in det.polled_tables():
        rules = [r for r in det.class_rules(st.anomaly_class) if det.runnable(r, st.product)]
        if not rules:
            continue
        cols, _ = class_columns(rules, st.anomaly_class)
        src = (streams or {}).get(st.table) or event_stream(spark, det.lake, st)
        expanded = det.expand_by_rule(_qualify(det, st, src).select(*cols, EVENT_TIME), rules)
        stats = (expanded.where(F.col("target").isNotNull()).groupBy("rule_code", "key")
                 .agg(F.min(EVENT_TIME).alias(EVENT_TIME), F.count(F.lit(1)).alias("recent_count")))

        def merge(batch: DataFrame, epoch: int, st=st) -> None:
            tagged = batch.withColumn("product", F.lit(st.product)).withColumn("table_name", F.lit(st.table))
            write_changes(tagged.withColumn("source_class", F.lit(st.anomaly_class)), changes_path, epoch,
                          ["source_class", "product", "table_name"])

        _run(stats.writeStream.outputMode("update").foreachBatch(merge), _checkpoint(root, st))

    sink = VersionedTable(spark, f"{root}/sink")
    sink.commit(alerts_from_stats(spark, det, _read_changes(spark, changes_path)))
    return sink.read()


def alerts_from_stats(spark: SparkSession, det: Detection, changes: DataFrame | None) -> DataFrame:
    """Alerts from accumulated per-table key statistics: counts only grow and
    earliest times only fall, so each table's latest state is its largest count
    and least time; tables of one product are then pooled."""
    empty = spark.createDataFrame([], "anomaly_class string, product string, rule_code string, anomaly string, "
                                      "key map<string,string>, timestamp timestamp")
    if changes is None:
        return empty
    per_table = changes.groupBy("product", "table_name", "rule_code", "key").agg(
        F.min(EVENT_TIME).alias(EVENT_TIME), F.max("recent_count").alias("recent_count"))
    stats = per_table.groupBy("product", "rule_code", "key").agg(
        F.min(EVENT_TIME).alias(EVENT_TIME), F.sum("recent_count").alias("recent_count"))
    meta = spark.createDataFrame(
        [(r.rule_code, r.anomaly_class, r.name, r.type, r.threshold, list(r.fields)) for r in det.rules],
        "rule_code string, anomaly_class string, anomaly string, type string, threshold bigint, names array<string>")
    outs = []
    for cls in sorted({r.anomaly_class for r in det.rules}):
        for product in sorted(det.classes[cls].products if cls in det.classes else []):
            listlike = [r for r in det.class_rules(cls) if r.type == "listlike" and det.runnable(r, product)]
            if not listlike:
                continue
            _, base_cols = class_columns(listlike, cls)
            rows = det.known(cls, product, base_cols)
            if rows.isEmpty():
                continue  # a missing baseline yields no list alerts
            known = det.expand_by_rule(rows, listlike).select("rule_code", "key")
            mine = stats.where((F.col("product") == product)
                               & F.col("rule_code").isin(*[r.rule_code for r in listlike]))
            outs.append(anti_join_null_safe(mine, known_among(known, mine, ["rule_code", "key"]), ["rule_code", "key"]))
    aggregate_codes = [r.rule_code for r in det.rules if r.type == "aggregate"]
    # One row per rule: the rule metadata is broadcast.
    bursts = stats.join(F.broadcast(meta), "rule_code").where(
        F.col("rule_code").isin(*aggregate_codes) & (F.col("recent_count") > F.col("threshold")))
    listed = [o.join(F.broadcast(meta), "rule_code") for o in outs]
    alerts = reduce(DataFrame.unionByName, [*listed, bursts])
    return alerts.select("anomaly_class", "product", "rule_code", "anomaly",
                         F.map_from_arrays("names", "key").alias("key"), EVENT_TIME).unionByName(empty)
