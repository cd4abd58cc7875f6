"""Catching up after an outage, explaining alerts and rolling out changed rules, each
against a plain Python version. All rows are made up for the tests."""

import datetime as dt
import random

from helpers import MAIL_REQ, RULES_SCHEMA, SOURCES_SCHEMA, UTC, build_mail_lake, rules_rows, sources_rows, t

from firstsight.functions.time import RunClock
from firstsight.plans.baseline import store_of
from firstsight.plans.cycle import daily_cycle_detect, roll_out_rules, store_baselines
from firstsight.plans.outage import outage_catch_up
from firstsight.plans.triage import alert_explanation
from firstsight.sources.tables import Lake

AS_OF = t("2024-03-31 10:00:00")
CURSOR = t("2024-03-28 10:00:00")
AT = ("2024-03-31 10:00:00", "UTC")
DAY = dt.timedelta(days=1)
NAMES = ["ann", "Ann", " ann\t", "bob", "BOB", "", None, "Жанна", "жанна", "eve", "CORP\\eve", "kim\n", "kim"]


def random_mail(n: int = 400) -> list[tuple]:
    rnd = random.Random(5)
    out = []
    for i in range(n):
        at = AS_OF - dt.timedelta(minutes=rnd.choice([rnd.randrange(60 * 24 * 4), rnd.randrange(60 * 24 * 40)]))
        end = rnd.choice([at, at, at + dt.timedelta(hours=5), at - DAY, at - 2 * DAY, AS_OF - DAY, None])
        out.append((i, at, end, at, rnd.choice(["SEND", "SEND", "FAIL"]), rnd.choice(NAMES), rnd.choice(NAMES),
                    f"m{i}", "relay", "client", "MailRelay 7", rnd.choice(["hello", None, ""]), 1))
    return out


def mail_lake(spark, path) -> tuple[str, list[tuple]]:
    rows = random_mail()
    cursor = ("Email Traffic", "MailRelay", "mail_events", CURSOR)
    return build_mail_lake(spark, str(path), rows, cursors=[cursor]), [r for r in rows if r[4] == "SEND"]


def plain_keys(rows: list[tuple]) -> tuple[set, dict, dict]:
    """(known pairs, tested pairs, skipped pairs), the latter two with their earliest time."""
    known = {(r[5], r[6]) for r in rows if t("2024-02-29 10:00:00") <= r[1] < CURSOR}
    tested, skipped = {}, {}
    for r in rows:
        if r[5] is None or r[2] is None or not CURSOR <= r[1] <= AS_OF:
            continue
        if r[2] > AS_OF - DAY:
            found = tested
        elif r[2] > r[1] - DAY:
            found = skipped
        else:
            continue
        key = (r[5], r[6])
        found[key] = min(found.get(key, r[1]), r[1])
    return known, tested, skipped


def pair(r) -> tuple:
    return r.key["sender_address"], r.key["recipient_address"]


def test_alerts_are_explained(spark, tmp_path):
    root, rows = mail_lake(spark, tmp_path / "lake")
    known, tested, _ = plain_keys(rows)

    def plain(key):
        return tuple(v if v is None else v.strip(" \t\r\n").lower() for v in key)

    expected = {}
    for key in tested.keys() - known:
        new = [name for name, i in (("recipient_address", 1), ("sender_address", 0)) if key[i] not in {k[i] for k in known}]
        expected[key] = (new, sum(plain(k) == plain(key) for k in known), tested[key])
    got = alert_explanation(spark, root, *AT).collect()
    assert {pair(r): (r.new_fields, r.known_spellings, r.timestamp.astimezone(UTC)) for r in got} == expected
    assert len(got) == len(expected)
    assert {bool(n) for _, n, _ in expected.values()} == {True, False}


def test_new_values_are_named(spark, tmp_path):
    old = (0, t("2024-03-10 00:00:00"), None, AS_OF, "SEND", "ann", "bob", "m", "s", "c", "p", "s", 1)
    new = (1, t("2024-03-31 09:59:00"), AS_OF, AS_OF, "SEND", "ann", None, "m", "s", "c", "p", "s", 1)
    rows = alert_explanation(spark, build_mail_lake(spark, str(tmp_path), [old, new]), *AT).collect()
    assert [(r.new_fields, r.known_spellings) for r in rows] == [(["recipient_address"], 0)]


def test_a_corrected_rule_works_the_same_day(spark, tmp_path):
    root, _ = mail_lake(spark, tmp_path / "lake")
    subject = ("Email Traffic", "EM9", "New subject", "", "listlike", "sender_address, subject", "sender_address")
    other = ("Relays", "RL1", "New relay", "", "listlike", "client_hostname", "client_hostname", "client_hostname", "db", "t", None)
    sources = spark.createDataFrame([*sources_rows(), ("Relays", "MailRelay", "events_db", "mail_events", None, None)], SOURCES_SCHEMA)

    def sheet(req):
        return spark.createDataFrame([*rules_rows(), other, (*subject, req, "db", "t", None)], RULES_SCHEMA)

    def stored(lake, cls):
        return sorted((str(r) for r in store_of(spark, lake, cls, state).read(cls).select("uuid", "events", "_metadata.file_modification_time").collect()))

    state, night = str(tmp_path / "state"), "2024-03-31 01:00:00"
    lake = Lake(spark, root).use("anomaly_rules", sheet(MAIL_REQ)).use("event_sources", sources)
    store_baselines(spark, lake, RunClock.at(night, "UTC"), state)
    relays = stored(lake, "Relays")
    got = roll_out_rules(spark, lake, sheet(f"{MAIL_REQ},subject"), night, *AT, state_dir=state)
    right = Lake(spark, root).use("anomaly_rules", sheet(f"{MAIL_REQ},subject")).use("event_sources", sources)
    want = daily_cycle_detect(spark, right, night, *AT, state_dir=str(tmp_path / "other")).where("anomaly_class = 'Email Traffic'")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r.rule_code for r in got.collect()} >= {"EM1", "EM9"}
    assert stored(lake, "Relays") == relays
    # The same sheet once more changes nothing.
    assert roll_out_rules(spark, lake, sheet(f"{MAIL_REQ},subject"), night, *AT, state_dir=state).isEmpty()
