"""The baseline job feeding the polls, and polls that read their events once."""

import datetime as dt

import pytest
from helpers import EDGE_ROWS, RULES_SCHEMA, build_mail_lake, mail_row, rules_rows, t, write_table

from firstsight.functions.time import RunClock
from firstsight.plans import backfill, baseline, mail
from firstsight.plans.detection import Detection, read_cursors
from firstsight.sources.catalog import baseline_source_select, rule_field_check
from firstsight.sources.rules import class_read_columns
from firstsight.sources.store import VersionedTable, checkpointed

NEXT_DAY = [
    mail_row(1, "2024-02-29 12:00:00", "ann", "old"),  # out of the next day's month, but
    mail_row(2, "2024-03-20 12:00:00", "ann", "old"),  # repeated within it
    mail_row(3, "2024-03-30 15:00:00", "ann", "fresh"),  # after the snapshot's day began
    *(mail_row(10 + i, f"2024-03-31 09:5{6 + i}:00", "ann", who) for i, who in enumerate(("old", "fresh", "new"))),
]


def test_polls_read_the_compacted_store(spark, tmp_path):
    stored = [("ann", "relay-1", who, "m", "client-1", "SEND", "MailRelay 7", t("2024-03-20 12:00:00"), who + str(n))
              for who in ("old", "fresh") for n in range(2)]
    root, state = build_mail_lake(spark, str(tmp_path / "lake"), NEXT_DAY, with_store=True, store_rows=stored), str(tmp_path / "state")
    assert {r.copies for r in baseline.baseline_store_compact(spark, root, state).collect()} == {2}
    det = Detection.load(spark, root, RunClock.at("2024-03-31 10:00:00", "UTC"), cursors=None, stores=f"{state}/stores")
    assert det.snapshot(det.classes["Email Traffic"], ["sender_address"]).count() == 2
    assert [r.recipient_address for r in det.rule_alerts("EM1").collect()] == ["new"]


def test_an_invalid_rule_raises_no_alerts(spark, tmp_path):
    root = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS)
    write_table(spark, root, "anomaly_rules", [(*r[:4], "unknown", *r[5:]) if r[1] == "EM1" else r for r in rules_rows()], RULES_SCHEMA)
    at = ("2024-03-31 10:00:00", "UTC")
    assert mail.mail_detect_resume(spark, root, *at, state_dir=str(tmp_path / "state")).count() == 0
    assert mail.resume_alerts(spark, root, *at).count() == 0
    assert mail.mail_novelty_approx(spark, root, *at).count() == 0
    assert backfill.mail_daily_firsts_backfill(spark, root, "2024-03-30", "2024-03-31", "UTC", str(tmp_path / "days")).count() == 0


def test_a_later_snapshot_is_not_used(spark, tmp_path):
    root, state = build_mail_lake(spark, str(tmp_path / "lake"), NEXT_DAY, with_store=True), str(tmp_path / "state")
    baseline.mail_baseline_snapshot(spark, root, "2024-04-02 10:00:00", "UTC", state)
    det = Detection.load(spark, root, RunClock.at("2024-03-31 10:00:00", "UTC"), cursors=None, stores=f"{state}/stores")
    assert det.snapshot(det.classes["Email Traffic"], ["sender_address"]) is None


def test_a_poll_reads_recent_events_once(spark, tmp_path):
    root = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS)
    det = Detection.load(spark, root, RunClock.at("2024-03-31 10:00:00", "UTC"), cursors=None, keep=checkpointed)
    for alerts in (det.all_alerts(), det.rule_alerts("EM1"), det.rule_alerts("EM2")):
        plan = alerts._jdf.queryExecution().optimizedPlan().toString()
        # What is left to read is the baseline month.
        assert "(end_time" not in plan and plan.count("Relation [") == 1
    assert "Relation [" not in det.new_cursors(None)._jdf.queryExecution().optimizedPlan().toString()


def test_cursors_saved_as_text(spark):
    rows = [("c", "p", "t", "2024-03-31T09:59:30.000001+00:00"), ("c", "p", "t", None)]
    saved = spark.createDataFrame(rows, "anomaly_class string, product string, table_name string, last_occurrence string")
    assert read_cursors(saved) == {("c", "p", "t"): t("2024-03-31 09:59:30.000001")}


def test_where_baselines_come_from_and_what_rules_read(spark, tmp_path):
    plain = build_mail_lake(spark, str(tmp_path / "plain"), EDGE_ROWS)
    stored = build_mail_lake(spark, str(tmp_path / "stored"), EDGE_ROWS, with_store=True)
    assert [tuple(r) for r in baseline_source_select(spark, plain).collect()] == [("Email Traffic", "MailRelay", "mail_events", False)]
    assert [tuple(r) for r in baseline_source_select(spark, stored).collect()] == [("Email Traffic", "MailRelay", "mail_baseline", True)]
    assert {(r.rule_code, r.table_name, tuple(r.missing)) for r in rule_field_check(spark, plain).collect()} == {
        ("EM1", "mail_events", ()), ("EM2", "mail_events", ())}
    columns = class_read_columns(spark, plain).first()
    assert columns.baseline_columns == ["recipient_address", "sender_address"] and len(columns.recent_columns) == 7


def test_current_version_and_tags(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.current() is None and not table.has_tag("a")
    for n, tag in enumerate(("a", None, "b"), 1):
        assert table.commit(spark.range(n), tag=tag) == n
    assert table.read().count() == 3 and table.has_tag("a") and not table.has_tag("c")
