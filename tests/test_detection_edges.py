"""The mail rule's decisions on hand-built rows: windows, bounds, nulls, ties."""

import datetime as dt

from helpers import EDGE_ALERT_MESSAGES, EDGE_ROWS, build_mail_lake, mail_row, t

from firstsight.functions.time import RunClock
from firstsight.plans.detection import Detection
from firstsight.sources.catalog import baseline_source_failover

AS_OF = RunClock.at("2024-03-31 10:00:00", "UTC")


def _first_run(spark, lake):
    return Detection.load(spark, lake, AS_OF, cursors=None).rule_alerts("EM1")


def test_first_run_edge_cases(spark, tmp_path):
    lake = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS)
    rows = _first_run(spark, lake).collect()
    assert {r.message_id for r in rows} == EDGE_ALERT_MESSAGES
    by_pair = {(r.sender_address, r.recipient_address): r for r in rows}
    # a new key with a null part alerts; the null target never does
    assert ("bob", None) in by_pair
    assert all(r.sender_address is not None for r in rows)
    # the inclusive upper bound of the recent window
    assert by_pair[("bob", "alice")].timestamp == dt.datetime(2024, 3, 31, 10, 0)
    assert {r.anomaly for r in rows} == {"Unusual recipient"}
    assert {r.product for r in rows} == {"MailRelay"}


def test_context_comes_from_the_novel_key_not_the_subject(spark, tmp_path):
    lake = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS)
    rows = {r.recipient_address: r for r in _first_run(spark, lake).collect() if r.sender_address == "alice"}
    # r01 (alice -> bob, the earliest of alice's recent rows) is known and must not supply context
    assert rows["carol"].message_id == "r02"
    assert rows["erin"].message_id == "r05"


def test_ties_go_to_smallest_context_nulls_last(spark, tmp_path):
    rows = [
        mail_row(1, "2024-03-10 12:00:00", "zed", "known"),
        mail_row(2, "2024-03-31 09:57:00", "amy", "new", client=None, message="m-null-client"),
        mail_row(3, "2024-03-31 09:57:00", "amy", "new", client="c-2", message="m-c2"),
        mail_row(4, "2024-03-31 09:57:00", "amy", "new", client="c-1", message="m-c1-b"),
        mail_row(5, "2024-03-31 09:57:00", "amy", "new", client="c-1", message="m-c1-a"),
    ]
    lake = build_mail_lake(spark, str(tmp_path / "lake"), rows)
    (row,) = _first_run(spark, lake).collect()
    assert (row.client_hostname, row.message_id) == ("c-1", "m-c1-a")


def test_empty_baseline_reports_nothing(spark, tmp_path):
    rows = [r for r in EDGE_ROWS if r[1] >= t("2024-03-31 09:55:00")]
    lake = build_mail_lake(spark, str(tmp_path / "lake"), rows)
    out = _first_run(spark, lake)
    assert out.count() == 0
    assert "sender_address" in out.columns and "anomaly" in out.columns


def test_event_at_midnight_cannot_hide_itself(spark, tmp_path):
    # polled at 00:01 with a cursor at 23:55: the 23:58 event lies in both the
    # baseline month (which ends at midnight) and the recent window
    rows = [mail_row(1, "2024-03-10 12:00:00", "zed", "known"),
            mail_row(2, "2024-03-31 23:58:00", "amy", "late-night")]
    lake = build_mail_lake(spark, str(tmp_path / "lake"), rows,
                           cursors=[("Email Traffic", "MailRelay", "mail_events", t("2024-03-31 23:55:00"))])
    clock = RunClock.at("2024-04-01 00:01:00", "UTC")
    out = Detection.load(spark, lake, clock).rule_alerts("EM1").collect()
    assert [(r.sender_address, r.recipient_address) for r in out] == [("amy", "late-night")]


def test_count_detector_counts_every_row(spark, tmp_path):
    rows = EDGE_ROWS + [mail_row(30, "2024-03-31 09:59:30", "alice", "carol", message="dup")] * 2
    lake = build_mail_lake(spark, str(tmp_path / "lake"), rows)
    out = {r.sender_address: r for r in
           Detection.load(spark, lake, AS_OF, cursors=None).rule_alerts("EM2").collect()}
    # alice: r01-r08 (r11 is filtered, r12 stale) plus the 2 repeated deliveries
    assert out["alice"].recent_count == 10
    # b01, b02, b04 and b06 lie in the baseline month
    assert out["alice"].baseline_count == 4
    assert out["bob"].recent_count == 2
    assert None not in out


def test_store_down_falls_back_to_raw_events(spark, tmp_path):
    # the class names a stored baseline whose table cannot be read
    lake = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS, with_store=True)
    rows = _first_run(spark, lake).collect()
    assert {r.message_id for r in rows} == EDGE_ALERT_MESSAGES
    (choice,) = baseline_source_failover(spark, lake).collect()
    assert (choice.baseline_table, choice.from_store, choice.store_available) == ("mail_events", False, False)


def test_stored_baseline_is_used_when_configured(spark, tmp_path):
    # the store knows (alice, carol); the raw events alone would flag it
    store = [("alice", "relay-1", "carol", "m0", "client-1", "SEND", "MailRelay 7", t("2024-03-20 08:00:00"), "u1")]
    lake = build_mail_lake(spark, str(tmp_path / "lake"), EDGE_ROWS, with_store=True, store_rows=store)
    rows = {(r.sender_address, r.recipient_address) for r in _first_run(spark, lake).collect()}
    assert ("alice", "carol") not in rows
    # the store replaces the raw baseline: pairs known only to raw events are new again
    assert ("alice", "dave") in rows
