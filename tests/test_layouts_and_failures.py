"""Tables of several files, shared tables, missing sources and reruns."""

import os

import pytest
from helpers import EDGE_ROWS, MAIL_SCHEMA, SOURCES_SCHEMA, build_mail_lake, mail_row, sources_rows, t, write_table
from pyspark.sql import functions as F

from firstsight.functions.keys import stable_id
from firstsight.functions.time import RunClock
from firstsight.operators.detect import known_among
from firstsight.plans import backfill, mail
from firstsight.plans.detection import Detection
from firstsight.sources.tables import Lake
from firstsight.streaming.detect_stream import stream_all_rules, stream_rule

AS_OF = "2024-03-31 10:00:00"


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_folders_and_products_that_share_a_table(spark, tmp_path):
    root = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS)
    more = [mail_row(50 + i, "2024-03-31 09:57:30", "zoe", f"x{i}", server="relay-2") for i in range(3)]
    events = spark.createDataFrame([*EDGE_ROWS, *more], MAIL_SCHEMA)
    events.repartition(3).write.mode("overwrite").parquet(os.path.join(root, "mail_events.parquet"))
    cloud = ("Email Traffic", "Cloud", "events_db", "mail_events", "server_hostname", ["relay-2"])
    write_table(spark, root, "event_sources", [*sources_rows(), cloud], SOURCES_SCHEMA)
    known = mail_row(90, "2024-03-10 12:00:00", "zoe", "x0", server="relay-2")
    spark.createDataFrame([known], MAIL_SCHEMA).write.mode("append").parquet(os.path.join(root, "mail_events.parquet"))
    det = Detection.load(spark, root, RunClock.at(AS_OF, "UTC"), cursors=None)
    batch = det.rule_alerts("EM1")
    assert {r.product for r in batch.collect()} == {"MailRelay", "Cloud"}
    assert _rows(stream_rule(spark, det, "EM1", str(tmp_path / "one"), columns=batch.columns)) == _rows(batch)
    every = det.all_alerts()
    assert _rows(stream_all_rules(spark, det, str(tmp_path / "all")).select(*every.columns)) == _rows(every)


def test_ids_do_not_depend_on_the_session_zone(spark):
    # The two instants show the same local time in New York, an hour apart.
    seconds = spark.createDataFrame([(1730610000,), (1730613600,)], "s long")
    before, ids = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for zone in ("UTC", "Europe/Moscow", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = seconds.select(stable_id(F.timestamp_seconds("s"), F.lit(None), F.lit(""))).collect()
            ids.add(tuple(r[0] for r in rows))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(ids) == 1 and len(set(ids.pop())) == 2


def test_backfill_rerun_withdraws_alerts(spark, tmp_path):
    new = mail_row(1, "2024-03-31 09:00:00", "a", "b")
    root, state = build_mail_lake(spark, str(tmp_path / "lake"), [new]), str(tmp_path / "state")
    run = lambda data: backfill.mail_daily_firsts_backfill(spark, data, "2024-03-30", "2024-03-31", "UTC", state).count()
    assert run(root) == 1
    late = mail_row(2, "2024-03-20 09:00:00", "a", "b")
    assert run(build_mail_lake(spark, str(tmp_path / "later"), [new, late])) == 0


def test_only_missing_tables_count_as_absent(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert not lake.exists("nothing") and not lake.available("nothing")

    def refuse(spark, database, name):
        raise PermissionError(name)

    closed = Lake(spark, reader=refuse)
    assert not closed.available("events")
    with pytest.raises(PermissionError):
        closed.exists("events")


def test_mail_jobs_start_without_a_cursor(spark, tmp_path):
    root = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS)
    assert mail.resume_window_mail(spark, root, AS_OF, "UTC").count() == 13
    assert mail.mail_novel_pairs(spark, root, AS_OF, "UTC").count() > 0
    checked = mail.mail_event_quarantine(spark, root, AS_OF, "UTC", str(tmp_path / "state"))
    assert checked.count() == len(EDGE_ROWS)


def test_stored_combinations_are_known_by_their_last_occurrence(spark, tmp_path):
    events = [mail_row(1, "2024-03-31 09:57:00", "a", "b"), mail_row(2, "2024-03-31 09:57:00", "a", "c")]
    root = build_mail_lake(spark, str(tmp_path / "lake"), events, with_store=True)
    stored = [("a", "b", t("2024-02-20 00:00:00"), t("2024-03-20 00:00:00")), ("a", "c", t("2024-02-10 00:00:00"), t("2024-02-20 00:00:00"))]
    write_table(spark, root, "mail_baseline", stored, "sender_address string, recipient_address string, first_occurrence timestamp, last_occurrence timestamp")
    det = Detection.load(spark, root, RunClock.at(AS_OF, "UTC"), cursors=None)
    alerts = det.rule_alerts("EM1", guard_empty=False).collect()
    assert [r.recipient_address for r in alerts] == ["c"]


def test_known_keys_are_reduced_before_they_are_shuffled(spark, tmp_path):
    root = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS)
    events = spark.read.parquet(os.path.join(root, "mail_events.parquet"))
    plan = known_among(events, events.limit(3), mail.PAIR)._jdf.queryExecution().executedPlan().toString()
    exchange = [i for i, line in enumerate(plan.split("\n")) if "Exchange hashpartitioning" in line]
    assert exchange and any("HashAggregate" in plan.split("\n")[i + 1] for i in exchange)
