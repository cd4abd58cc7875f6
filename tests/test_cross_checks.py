"""Jobs without one fixed statement, checked against independent computations."""

import datetime as dt
import os

import duckdb
from helpers import sf

from firstsight.plans import backfill, rules_jobs
from firstsight.plans.detection import Detection
from firstsight.plans.schedule import POLL_TIMES_UTC, scheduled_clock
from firstsight.streaming import jobs as streaming
from firstsight.streaming.detect_stream import stream_rule

UTC = dt.timezone.utc


def _norm(v):
    return v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def _long_keys(rows):
    return {(r.rule_code, r.product, tuple(sorted(r.key.items(), key=lambda kv: kv[0])), _norm(r.timestamp))
            for r in rows}


def test_all_rules_equals_each_rule_alone(spark, state_dir):
    data = sf("0.01")
    got = _long_keys(rules_jobs.all_rules_detect(spark, data, state_dir=state_dir).collect())
    det = Detection.load(spark, data, scheduled_clock())
    want = set()
    for rule in det.rules:
        for r in det.rule_alerts(rule.rule_code).collect():
            key = tuple(sorted((f, getattr(r, f)) for f in rule.fields))
            want.add((rule.rule_code, r.product, key, _norm(r.timestamp)))
    assert got == want
    ratio = {(r.rule_code, r.product): r.novel_keys for r in rules_jobs.rule_novelty_ratio(spark, data).collect()}
    for (code, product), n in ratio.items():
        assert n == sum(1 for g in got if g[0] == code and g[1] == product)


def test_all_rules_stream_equals_batch(spark, state_dir):
    data = sf("0.01")
    batch = _long_keys(rules_jobs.all_rules_detect(spark, data, state_dir=state_dir + "-b").collect())
    stream = _long_keys(streaming.all_rules_stream(spark, data, state_dir=state_dir + "-s").collect())
    assert stream == batch


def test_cursor_advance_matches_qualifying_maxima(spark, state_dir):
    data = sf("0.01")
    new = {(r.anomaly_class, r.product, r.table_name): _norm(r.last_occurrence)
           for r in rules_jobs.cursor_advance(spark, data, state_dir=state_dir).collect()}
    starts = {(r.anomaly_class, r.product, r.table_name): r for r in rules_jobs.cursor_read(spark, data).collect()}
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    mail = os.path.join(data, "mail_events.parquet")
    (want,) = con.sql(f"""SELECT max("timestamp") FROM '{mail}' WHERE event_id IN ('RECEIVED','SEND')
        AND device_product = 'MailRelay 7' AND "timestamp" BETWEEN TIMESTAMPTZ '2026-03-31 08:00:00.123+00'
        AND TIMESTAMPTZ '2026-03-31 20:30:00+00' AND end_time > TIMESTAMPTZ '2026-03-30 20:30:00+00'""").fetchall()[0]
    assert new[("Email Traffic", "MailRelay", "mail_events")] == _norm(want)
    assert set(starts) <= set(new)


def _chain_replay(data):
    """The day's polls replayed in DuckDB: cursor chain, then each poll's alerts."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("mail_events", "mail_baseline"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data, t)}.parquet'")
    start = dt.datetime(2026, 3, 31, 8, 0, 0, 123000, tzinfo=UTC)
    alerts, tested = [], []
    for s in POLL_TIMES_UTC:
        t = dt.datetime.fromisoformat(s).replace(tzinfo=UTC)
        clock = scheduled_clock().with_as_of(t)
        lo, hi = clock.baseline_bounds()
        recent = f"""SELECT * FROM mail_events WHERE event_id IN ('RECEIVED','SEND') AND device_product = 'MailRelay 7'
            AND ingested_at <= '{t}' AND "timestamp" BETWEEN '{start}' AND '{t}'
            AND end_time > '{clock.freshness_floor()}'"""
        rows = con.sql(f"""
            WITH r AS ({recent}), k AS (SELECT DISTINCT sender_address, recipient_address FROM mail_baseline
              WHERE "timestamp" BETWEEN '{lo}' AND '{hi}' AND "timestamp" < '{start}')
            SELECT sender_address, recipient_address, message_id, "timestamp" FROM r WHERE sender_address IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM k WHERE k.sender_address IS NOT DISTINCT FROM r.sender_address
                              AND k.recipient_address IS NOT DISTINCT FROM r.recipient_address)
            QUALIFY row_number() OVER (PARTITION BY sender_address, recipient_address ORDER BY "timestamp",
              client_hostname NULLS LAST, device_product NULLS LAST, event_id NULLS LAST, message_id NULLS LAST,
              server_hostname NULLS LAST) = 1""").fetchall()
        alerts += [(t.replace(tzinfo=None), *[_norm(v) for v in r]) for r in rows]
        tested += [(r[0], _norm(r[1])) for r in con.sql(f"SELECT record_id, ingested_at FROM ({recent})").fetchall()]
        (newest,) = con.sql(f'SELECT max("timestamp") FROM ({recent})').fetchall()[0]
        start = newest.astimezone(UTC) if newest is not None else start
    return sorted(alerts, key=repr), set(tested)


def test_volume_by_rule_agrees_with_the_mail_rule(spark):
    data = sf("0.01")
    mail_only = {r.day: (r.alerts, r.senders) for r in backfill.rule_alert_volume_daily(spark, data).collect()}
    by_rule = {r.day: (r.alerts, r.subjects) for r in backfill.rule_alert_volume_by_rule(spark, data).collect()
               if r.rule_code == "EM1"}
    assert by_rule == mail_only


def test_key_count_sizing_is_exact_at_this_scale(spark):
    data = sf("0.01")
    got = {(r.rule_code, r.product): r.approx_keys for r in rules_jobs.baseline_key_count_approx(spark, data).collect()}
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    mail = os.path.join(data, "mail_events.parquet")
    window = "\"timestamp\" BETWEEN TIMESTAMPTZ '2026-02-28 20:30:00+00' AND TIMESTAMPTZ '2026-03-30 21:00:00+00'"
    (em1,) = con.sql(f"""SELECT count(*) FROM (SELECT DISTINCT sender_address, recipient_address FROM '{mail}'
        WHERE event_id IN ('RECEIVED','SEND') AND device_product = 'MailRelay 7' AND {window})""").fetchall()[0]
    # below 16,384 keys the sketch holds every key, so the estimate is exact
    assert got[("EM1", "MailRelay")] == em1


def test_high_water_marks_cover_every_event_table(spark):
    names = {r.table_name for r in rules_jobs.source_high_water_marks(spark, os.path.join(
        os.environ["TEST_DATA_DIR"], "odd")).collect()}
    assert names == {"mail_events", "win_logons", "unix_logons", "vpn_events", "account_actions",
                     "ou_changes", "group_actions"}


def test_any_list_rule_streams_like_its_batch(spark, tmp_path):
    data = sf("0.01")
    det = Detection.load(spark, data, scheduled_clock())
    for code in ("UA1", "LG1"):  # two tables pooled in one product; two products
        batch = det.rule_alerts(code).collect()
        stream = stream_rule(spark, det, code, str(tmp_path / code)).collect()
        assert sorted(map(tuple, stream), key=repr) == sorted(map(tuple, batch), key=repr)
