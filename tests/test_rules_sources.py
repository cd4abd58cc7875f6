"""Rule sheet normalization, the source map and row conditions."""

import datetime as dt

from helpers import RULES_SCHEMA, SOURCES_SCHEMA, sf

from firstsight.functions.time import RunClock, local_date, minus_months
from firstsight.operators.conditions import filter_equals, filter_in
from firstsight.plans import mail
from firstsight.sources.catalog import resolve_sources
from firstsight.sources.rules import normalize_rules, read_rule_sheet
from firstsight.sources.tables import Lake

# Made-up rules covering each validation outcome.
SHEET = [
    ("\ufeffLogon", "R1", " New host ", "d", "Списочная", " duser , dhost ,", "duser", "duser, dhost, saddr", "db", "t", None),
    ("Logon", "R2", "Burst", "d", "AGGREGATE", "duser", "duser", "duser", "db", "t", " 12 "),
    ("Logon", "R3", "No threshold", "d", "aggregate", "duser", "duser", "duser", "db", "t", "1.5"),
    ("Logon", "R4", "Bad target", "d", "listlike", "duser, dhost", "saddr", "duser, dhost, saddr", "db", "t", None),
    ("Logon", "R5", "Unrequested", "d", "listlike", "duser, subject", "duser", "duser", "db", "t", None),
    ("  ", "R6", "Blank", "d", "listlike", "duser", "duser", "duser", "db", "t", None),
    ("Logon", "R7", "Ratio", "d", "ratio", "duser", "duser", "duser", "db", "t", None),
]


def test_rule_normalization_and_reasons(spark):
    rows = {r.rule_code: r for r in normalize_rules(spark.createDataFrame(SHEET, RULES_SCHEMA)).collect()}
    r1 = rows["R1"]
    assert r1.anomaly_class == "Logon" and r1.name == "New host" and r1.type == "listlike"
    assert r1.fields == ["target_user_name", "device_host"]
    assert r1.req_fields == ["target_user_name", "device_host", "attacker_address"]
    assert r1.target_field == "target_user_name" and r1.valid and r1.reason is None
    assert rows["R2"].type == "aggregate" and rows["R2"].threshold == 12 and rows["R2"].valid
    assert {c: rows[c].reason for c in ("R3", "R4", "R5", "R6", "R7")} == {
        "R3": "missing_threshold", "R4": "target_not_in_fields", "R5": "field_not_requested",
        "R6": "blank_class", "R7": "unknown_type"}
    assert rows["R3"].threshold is None


def test_rule_sheet_file(spark, tmp_path):
    path = tmp_path / "rules.csv"
    header = "anomaly_class;code;name;desc;type;fields;target_field;req_fields;write_database;write_table\n"
    body = "Email;E1;New pair;d; Списочная ;sender_address, recipient_address;sender_address;" \
           "sender_address, recipient_address;db;t\n"
    path.write_bytes(("\ufeff" + header + body).encode("utf-8"))
    (row,) = normalize_rules(read_rule_sheet(spark, str(path))).collect()
    assert (row.rule_code, row.anomaly_class, row.type, row.valid) == ("E1", "Email", "listlike", True)


def test_source_map_conditions(spark):
    sources = spark.createDataFrame([
        ("C", "P", "db", "t1", "kind", ["b", "a", "a"]),
        ("C", "P", "db", "t1", "kind", ["a", "c"]),
        ("C", "P", "db", "t1", "status", []),
        ("C", "P", "db", "t2", None, None),
        ("C", "Universal", "db2", "store", None, None),
    ], SOURCES_SCHEMA)
    rules = normalize_rules(spark.createDataFrame(
        [("C", "R", "n", "d", "listlike", "x", "x", "x", "db", "t", None)], RULES_SCHEMA))
    out = {r.table_name: r for r in resolve_sources(sources, rules).collect()}
    assert out["t1"].conditions == {"kind": ["a"], "status": []}
    assert out["t2"].conditions == {} and not out["t2"].is_store
    assert out["store"].is_store and out["t1"].has_rules


def test_filters_are_literal(spark):
    # made-up values, one with a quote that must not be read as SQL
    df = spark.createDataFrame([("it's",), ("its",), (None,)], "v string")
    assert [r.v for r in filter_equals(df, "v", "it's").collect()] == ["it's"]
    assert filter_in(df, "v", []).count() == 0
    assert filter_in(df, "v", ["its", "x"]).count() == 1


def test_clock_bounds():
    clock = RunClock.at("2026-03-31 23:30:00", "Europe/Moscow")
    lo, hi = clock.baseline_bounds()
    assert lo == dt.datetime(2026, 2, 28, 20, 30, tzinfo=dt.timezone.utc)
    assert hi == dt.datetime(2026, 3, 30, 21, 0, tzinfo=dt.timezone.utc)
    assert clock.local_date() == dt.date(2026, 3, 31)
    assert minus_months(dt.datetime(2024, 3, 31, 10), 1) == dt.datetime(2024, 2, 29, 10)
    naive = RunClock.at("2024-01-30 23:59:59")
    assert naive.baseline_bounds() == (dt.datetime(2023, 12, 30, 23, 59, 59), dt.datetime(2024, 1, 30))


def test_local_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 30, 21, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(local_date(df.ts, "Europe/Moscow").alias("d")).first().d == dt.date(2026, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lake_with_a_custom_reader(spark):
    # tables addressed by (database, name) through a reader function, as a JDBC source would be
    seen = []

    def reader(session, database, name):
        seen.append((database, name))
        return session.read.parquet(f"{sf('0.01')}/{name}.parquet")

    lake = Lake(spark, sf("0.01"), reader=reader)
    via_reader = sorted(map(tuple, mail.resume_alerts(spark, lake).collect()), key=repr)
    plain = sorted(map(tuple, mail.resume_alerts(spark, sf("0.01")).collect()), key=repr)
    assert via_reader == plain
    assert ("events_db", "mail_events") in seen and ("baseline_db", "mail_baseline") in seen
