"""Deployed jobs: rule sheets, alert tables, stores. All rows are made up for the tests."""

import datetime as dt

from helpers import EDGE_ALERT_MESSAGES, EDGE_ROWS, RULES_SCHEMA, build_mail_lake, mail_row, rules_rows

from firstsight.functions.time import RunClock
from firstsight.plans import baseline
from firstsight.plans.cycle import daily_cycle_detect, detect_to_tables, store_baselines
from firstsight.plans.detection import Detection
from firstsight.sources.rules import read_rule_sheet, write_rule_sheet
from firstsight.sources.store import class_store
from firstsight.sources.tables import Lake

AT = ("2024-03-31 10:00:00", "UTC")


def test_sheet_cells_survive_the_file(spark, tmp_path):
    odd = ['a;b', 'say "so"', '"', 'two\nlines', 'back\\slash', ' padded ', "\ttab", "\\\"", "#x", 'end"', "Списочная"]
    rows = [(*(odd[(i + k) % len(odd)] for i in range(10)), None) for k in range(len(odd))]
    sheet = spark.createDataFrame(rows, RULES_SCHEMA)
    write_rule_sheet(sheet, str(tmp_path / "rules.csv"))
    assert sorted(map(tuple, read_rule_sheet(spark, str(tmp_path / "rules.csv")).collect()), key=repr) == sorted(rows, key=repr)


def test_hand_written_sheets_still_read(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_bytes("﻿class;code;name;desc;type;fields\r\nMail;M1;First;;listlike;a, b\r\n".encode())
    row = read_rule_sheet(spark, str(path)).first()
    assert (row.rule_code, row.name, row.desc, row.fields.strip(), row.threshold) == ("M1", "First", None, "a, b", None)


def test_alerts_go_to_the_tables_that_rules_name(spark, tmp_path):
    root = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS)
    rules = [(*r[:8], " sec out ", name, r[10]) for r, name in zip(rules_rows(), ("firsts", None), strict=True)]
    write_rule_sheet(spark.createDataFrame(rules, RULES_SCHEMA), str(tmp_path / "rules.csv"))

    def poll(run):
        return detect_to_tables(spark, root, str(tmp_path / "rules.csv"), *AT, state_dir=str(tmp_path / run),
                                suffix="_test_tables", location=str(tmp_path / "tables"))

    first = poll("one")
    rows = first.read().collect()
    assert first.unrouted(["EM1", "EM2"]) == ["EM2"]
    assert {(r.write_database, r.write_table, r.rule_code) for r in rows} == {("sec out", "firsts", "EM1")}
    assert len(rows) == len({r.uuid for r in rows}) == len(EDGE_ALERT_MESSAGES)
    # The same poll again, from the same cursors, adds nothing.
    assert sorted(map(str, poll("two").read().collect())) == sorted(map(str, rows))
    spark.sql("DROP DATABASE `sec_x20_out_test_tables` CASCADE")


def test_a_poll_knows_what_the_night_stored(spark, tmp_path):
    rows = [mail_row(1, "2024-03-20 12:00:00", "ann", "old"), mail_row(2, "2024-03-31 05:00:00", "ann", "today"),
            *(mail_row(10 + i, f"2024-03-31 09:5{6 + i}:00", "ann", who) for i, who in enumerate(("old", "today", "new")))]
    root = build_mail_lake(spark, str(tmp_path / "lake"), rows)
    alerts = daily_cycle_detect(spark, root, "2024-03-31 01:00:00", *AT, state_dir=str(tmp_path / "state")).collect()
    # The baseline ends at midnight, so a contact of the morning is new.
    assert {r.key.get("recipient_address") for r in alerts if r.rule_code == "EM1"} == {"today", "new"}


def test_stores_replace_a_day_and_count_events(spark, tmp_path):
    rows = [mail_row(n, f"2024-03-2{n} 12:00:00", "ann", "old", message="m") for n in range(1, 4)]
    lake = Lake(spark, build_mail_lake(spark, str(tmp_path / "lake"), rows, with_store=True))
    for _ in range(2):
        store_baselines(spark, lake, RunClock.at("2024-03-30 01:00:00", "UTC"), str(tmp_path / "state"))
    stored = baseline.store_of(spark, lake, "Email Traffic", str(tmp_path / "state")).read().collect()
    assert [(r.events, r.snapshot_date, r.product) for r in stored] == [(3, dt.date(2024, 3, 30), "MailRelay")]
    det = Detection.load(spark, lake, RunClock.at(*AT), cursors=None, stores=f"{tmp_path}/state/stores")
    assert det.known("Email Traffic", "MailRelay", ["sender_address"]).agg({"events": "sum"}).first()[0] == 3


def test_expired_days_leave_the_storage(spark, tmp_path):
    def day(d, product="p"):
        return {product: spark.createDataFrame([("x", dt.datetime(2024, 3, d), "a: b/c", product, dt.date(2024, 3, d))],
                                               "k string, first_occurrence timestamp, anomaly_class string, product string, snapshot_date date")}

    store = class_store(spark, str(tmp_path), "a: b/c", None)
    store.path = str(tmp_path / "snapshots")
    for d in (1, 2, 3):
        store.write_snapshot(day(d), "a: b/c", dt.date(2024, 3, d))
    assert store.expire("a: b/c") == set()
    assert [r.snapshot_date.day for r in store.read().collect()] == [3]
    assert len(list((tmp_path / "snapshots").rglob("snapshot_date=*"))) == 1
    # Another run's day is not this run's to delete; it is named instead.
    later = class_store(spark, str(tmp_path), "a: b/c", None)
    later.path = store.path
    later.write_snapshot(day(4), "a: b/c", dt.date(2024, 3, 4))
    assert later.expire("a: b/c") == {("a: b/c", "p", dt.date(2024, 3, 3))}
    # A product that is gone on a rerun leaves nothing to read.
    later.write_snapshot(day(4, "q"), "a: b/c", dt.date(2024, 3, 4))
    assert [r["product"] for r in later.read(day=dt.date(2024, 3, 4)).collect()] == ["q"]
