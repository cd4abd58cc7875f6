"""Jobs against DuckDB statements of what they return, at sf0.01 and on the odd tables."""

import datetime as dt
import os

import duckdb
import pytest
from helpers import DATA_ROOT, sf

from firstsight.plans import backfill, baseline, mail, rules_jobs
from firstsight.plans.sql import MAIL_SNAPSHOT_SQL, ORACLE_SQL
from firstsight.streaming import jobs as streaming

JOBS = {
    "mail_detect_resume": mail.mail_detect_resume,
    "mail_detect_raw_baseline": mail.mail_detect_raw_baseline,
    "mail_detect_first_run": mail.mail_detect_first_run,
    "alerts_by_target": mail.alerts_by_target,
    "mail_detect_stream": streaming.mail_detect_stream,
    "mail_novelty_approx": mail.mail_novelty_approx,
    "mail_novel_pairs": mail.mail_novel_pairs,
    "mail_occurrence_rollup": mail.mail_occurrence_rollup,
    "rollup_newest_first": mail.rollup_newest_first,
    "baseline_window_mail": mail.baseline_window_mail,
    "recent_window_mail": mail.recent_window_mail,
    "resume_window_mail": mail.resume_window_mail,
    "freshness_guard_mail": mail.freshness_guard_mail,
    "filter_equals_unix": mail.filter_equals_unix,
    "filter_in_vpn": mail.filter_in_vpn,
    "account_rollup_union": mail.account_rollup_union,
    "latest_occurrence": mail.latest_occurrence,
    "stored_baseline_rekey": baseline.stored_baseline_rekey,
    "baseline_store_compact": baseline.baseline_store_compact,
    "baseline_store_drift": baseline.baseline_store_drift,
    "mail_pair_history": mail.mail_pair_history,
    "mail_burst_detect": mail.mail_burst_detect,
    "flagged_sender_activity": mail.flagged_sender_activity,
    "logon_new_host_detect": rules_jobs.logon_new_host_detect,
    "logon_new_type_detect": rules_jobs.logon_new_type_detect,
    "logon_storm_detect": rules_jobs.logon_storm_detect,
    "vpn_new_address_detect": rules_jobs.vpn_new_address_detect,
    "vpn_detect_stream": streaming.vpn_detect_stream,
    "account_new_target_detect": rules_jobs.account_new_target_detect,
    "group_new_group_detect": rules_jobs.group_new_group_detect,
    "mail_new_server_detect": mail.mail_new_server_detect,
    "mail_event_quarantine": mail.mail_event_quarantine,
    "sender_novel_fanout": mail.sender_novel_fanout,
    "dormant_pair_return": mail.dormant_pair_return,
    "mail_daily_firsts_backfill": backfill.mail_daily_firsts_backfill,
    "rule_alert_volume_daily": backfill.rule_alert_volume_daily,
    "alert_evidence": mail.alert_evidence,
    "anomaly_report": mail.anomaly_report,
    "event_scan_mail": mail.event_scan_mail,
    "source_high_water_marks": rules_jobs.source_high_water_marks,
    "empty_baseline_guard": mail.empty_baseline_guard,
}
STATEFUL = {"mail_detect_resume", "mail_detect_raw_baseline", "mail_detect_first_run", "mail_detect_stream",
            "baseline_store_compact", "vpn_detect_stream", "mail_event_quarantine", "mail_daily_firsts_backfill"}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(data):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(data):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(data, f)}'")
    return con


@pytest.fixture(scope="module")
def duck01():
    return _duck(sf("0.01"))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, duck01, name, tmp_path):
    kwargs = {"state_dir": str(tmp_path / "state")} if name in STATEFUL else {}
    got = JOBS[name](spark, sf("0.01"), **kwargs).collect()
    want = duck01.sql(ORACLE_SQL[name]).fetchall()
    assert _rows(got) == _rows(want)


def test_ordered_reports(spark):
    rows = mail.rollup_newest_first(spark, sf("0.01")).collect()
    firsts = [r.first_occurrence for r in rows]
    assert firsts == sorted(firsts, reverse=True)
    report = mail.anomaly_report(spark, sf("0.01")).collect()
    alerts = mail.resume_alerts(spark, sf("0.01")).collect()
    key = sorted(alerts, key=lambda r: (-r.timestamp.timestamp(), r.sender_address.encode(),
                                        (r.recipient_address is None, (r.recipient_address or "").encode())))
    assert [tuple(r) for r in report] == [tuple(r) for r in key[:20]]
    by_target = [r.sender_address.encode() for r in mail.alerts_by_target(spark, sf("0.01")).collect()]
    assert by_target == sorted(by_target)


@pytest.mark.parametrize("name", ["mail_detect_resume", "mail_novel_pairs", "mail_pair_history",
                                  "baseline_store_drift", "mail_burst_detect", "logon_new_host_detect",
                                  "account_new_target_detect", "mail_event_quarantine", "dormant_pair_return",
                                  "mail_daily_firsts_backfill"])
def test_odd_tables(spark, name, tmp_path):
    odd = os.path.join(DATA_ROOT, "odd")
    kwargs = {"state_dir": str(tmp_path / "state")} if name in STATEFUL else {}
    got = JOBS[name](spark, odd, **kwargs).collect()
    want = _duck(odd).sql(ORACLE_SQL[name]).fetchall()
    assert _rows(got) == _rows(want)


def test_snapshot_matches_sql(spark, duck01, tmp_path):
    snap = baseline.mail_baseline_snapshot(spark, sf("0.01"), state_dir=str(tmp_path / "s"))
    assert snap.select("uuid").distinct().count() == snap.count()
    assert _rows(snap.drop("uuid").collect()) == _rows(duck01.sql(MAIL_SNAPSHOT_SQL).fetchall())
