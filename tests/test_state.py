"""Jobs with state: replays, cursors, snapshots, chains and streams."""

import datetime as dt
import os

from helpers import EDGE_ROWS, MAIL_SCHEMA, build_mail_lake, mail_row, sf
from pyspark.sql import Window
from pyspark.sql import functions as F

from firstsight.functions.time import RunClock
from firstsight.plans import backfill, baseline, mail
from firstsight.plans.detection import Detection
from firstsight.sources.store import class_store
from firstsight.streaming.detect_stream import BATCH, stream_rule, write_changes

AS_OF = RunClock.at("2024-03-31 10:00:00", "UTC")
KEY = ("Email Traffic", "MailRelay", "mail_events")


def _cursor(state):
    cur = state.cursors.read()
    return None if cur is None else cur.where(F.col("table_name") == "mail_events").first().last_occurrence


def test_snapshot_rerun_replaces_the_day_and_retention_keeps_newest(spark, state_dir):
    data = sf("0.01")
    first = baseline.mail_baseline_snapshot(spark, data, state_dir=state_dir)
    n = first.count()
    again = baseline.mail_baseline_snapshot(spark, data, state_dir=state_dir)
    assert again.count() == n
    store = class_store(spark, f"{state_dir}/stores", "Email Traffic", "mail_baseline").read()
    assert store.count() == n
    assert again.select("uuid").distinct().count() == n
    retained = baseline.baseline_retention(spark, data, state_dir=state_dir + "-r")
    assert {r.snapshot_date for r in retained.select("snapshot_date").distinct().collect()} == {dt.date(2026, 3, 31)}
    # The rerun has replaced the files that the first result read.
    assert retained.drop("uuid").exceptAll(again.drop("uuid")).count() == 0
    assert retained.count() == n


def test_backfill_rerun_replaces_a_day(spark, state_dir):
    data = sf("0.01")
    full = backfill.mail_daily_firsts_backfill(spark, data, state_dir=state_dir)
    n = full.count()
    once = backfill.mail_daily_firsts_backfill(spark, data, first="2026-03-10", last="2026-03-10", state_dir=state_dir)
    assert once.count() == n
    volume = {r.day: r.alerts for r in backfill.rule_alert_volume_daily(spark, data).collect()}
    assert len(volume) == 31 and sum(volume.values()) == n


def test_stream_equals_batch_whatever_the_batches(spark, tmp_path):
    data = sf("0.01")
    batch = mail.resume_alerts(spark, data).collect()
    # the same rows delivered as several files in ingest order, newest context first
    events = spark.read.parquet(os.path.join(data, "mail_events.parquet"))
    src = str(tmp_path / "arrivals")
    ordered = events.withColumn("_part", F.ntile(4).over(Window.orderBy(F.col("ingested_at").desc())))
    for i in range(1, 5):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{src}/part{i}")
    stream = (spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(src))
    det = Detection.load(spark, data, RunClock.at("2026-03-31 23:30:00", "Europe/Moscow"))
    root = str(tmp_path / "stream")
    out = stream_rule(spark, det, "EM1", root, stream=stream, columns=mail.MAIL_ALERT_COLUMNS).collect()
    assert sorted(map(tuple, out), key=repr) == sorted(map(tuple, batch), key=repr)
    # a restart finds nothing new and changes nothing
    again = stream_rule(spark, det, "EM1", root, stream=stream, columns=mail.MAIL_ALERT_COLUMNS).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, batch), key=repr)


def test_sink_merge_is_idempotent(spark, state_dir):
    out = mail.anomaly_sink_merge(spark, sf("0.01"), state_dir=state_dir)
    assert out.count() == out.select("uuid").distinct().count()
    resume = mail.resume_alerts(spark, sf("0.01"))
    first = mail.mail_detect_first_run(spark, sf("0.01"), state_dir=state_dir + "-f")
    keys = ["sender_address", "recipient_address", "timestamp"]
    expected = resume.select(*keys).union(first.select(*keys)).distinct().count()
    assert out.count() == expected


def test_mail_schema_check_fails_before_reading(spark, tmp_path):
    root = str(tmp_path / "lake")
    build_mail_lake(spark, root, EDGE_ROWS)
    spark.createDataFrame([mail_row(1, "2024-03-31 09:56:00", "a", "b")], MAIL_SCHEMA).drop("end_time") \
        .write.mode("overwrite").parquet(os.path.join(root, "mail_events.parquet"))
    try:
        mail.event_scan_mail(spark, root)
    except ValueError as e:
        assert "end_time" in str(e)
    else:
        raise AssertionError("missing end_time was not reported")


def test_stream_restart_with_late_files(spark, tmp_path):
    data = sf("0.01")
    batch = mail.resume_alerts(spark, data).collect()
    events = spark.read.parquet(os.path.join(data, "mail_events.parquet"))
    src = str(tmp_path / "arrivals")
    parts = events.withColumn("_part", F.ntile(3).over(Window.orderBy(F.col("ingested_at").desc())))
    det = Detection.load(spark, data, RunClock.at("2026-03-31 23:30:00", "Europe/Moscow"))
    root = str(tmp_path / "stream")

    def run():
        stream = (spark.readStream.schema(events.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(src))
        return stream_rule(spark, det, "EM1", root, stream=stream, columns=mail.MAIL_ALERT_COLUMNS).collect()

    parts.where("_part = 1").drop("_part").coalesce(1).write.parquet(f"{src}/p1")
    first = run()
    assert len(first) <= len(batch)
    # the rest arrives after a stop, including rows older than those already seen
    for i in (2, 3):
        parts.where(f"_part = {i}").drop("_part").coalesce(1).write.parquet(f"{src}/p{i}")
    again = run()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, batch), key=repr)


def test_replayed_batch_replaces_its_partition(spark, tmp_path):
    path = str(tmp_path / "changes")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write_changes(rows, path, 0)
    write_changes(rows.where("k = 'a'"), path, 1)
    write_changes(rows.where("k = 'a'"), path, 1)  # a replay of batch 1
    out = spark.read.parquet(path)
    assert out.count() == 3
    assert out.where(f"{BATCH} = 1").count() == 1
