"""Jobs of the mail class (rules EM1-EM3) and their building blocks.

EM1 flags a sender writing to a recipient for the first time in a month, EM3 a
sender seen on a new relay server, and EM2 a sender with a burst of mail in one
poll. The source map keeps only ``SEND``/``RECEIVED`` records of the
``MailRelay 7`` product; the class's stored baseline holds the known combinations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.time import RunClock, ts_lit
from firstsight.operators.detect import detect_novel, novel_keys
from firstsight.operators.joins import left_join_null_safe, salted_join, tiled_join
from firstsight.operators.report import anomaly_report as top_alerts
from firstsight.operators.report import order_by_target
from firstsight.operators.rollup import latest_occurrence as newest_time
from firstsight.operators.rollup import newest_first, occurrence_rollup, union_rollups
from firstsight.operators.windows import baseline_window, freshness_guard, recent_window, resume_window, time_window
from firstsight.plans.detection import Detection, saved_cursors
from firstsight.plans.polls import PollState, poll_once, run_rule_poll
from firstsight.plans.schedule import RUN_AS_OF, RUN_ZONE, scheduled_clock
from firstsight.sources.catalog import load_plan
from firstsight.sources.events import checked_scan
from firstsight.sources.store import state_root
from firstsight.sources.tables import EVENT_TIME, Lake, as_lake

MAIL_CLASS = "Email Traffic"
MAIL_PRODUCT = "MailRelay"
MAIL_TABLE = "mail_events"
PAIR = ["sender_address", "recipient_address"]
MAIL_ALERT_COLUMNS = [
    "sender_address", "recipient_address", "server_hostname", "message_id",
    "client_hostname", "event_id", "device_product", EVENT_TIME, "anomaly",
]
MAIL_CONTEXT = ["server_hostname", "message_id", "client_hostname", "event_id", "device_product"]


def _mail_source(lake: Lake):
    _, classes = load_plan(lake)
    return classes[MAIL_CLASS].products[MAIL_PRODUCT][0]


def mail_rows(lake: Lake) -> DataFrame:
    """Mail records that count for the class: the source map's conditions."""
    st = _mail_source(lake)
    return lake.table(st.table, st.database).where(st.condition())


def saved_cursor(lake: Lake, key=(MAIL_CLASS, MAIL_PRODUCT, MAIL_TABLE)) -> dt.datetime | None:
    return saved_cursors(lake).get(key)


def poll_start(lake: Lake, clock: RunClock) -> dt.datetime:
    """Where the mail poll begins: at its saved cursor, else five minutes back."""
    cursor = saved_cursor(lake)
    return clock.first_run_start() if cursor is None else cursor


def mail_recent(lake: Lake, clock: RunClock) -> DataFrame:
    """Recent mail rows of a resumed poll: conditions, [cursor, as_of], freshness."""
    return freshness_guard(resume_window(mail_rows(lake), poll_start(lake, clock), clock), clock)


# --------------------------------------------------------------- windows
def baseline_window_mail(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Mail records of the baseline month; all columns, repeats kept."""
    return baseline_window(as_lake(spark, data).table(MAIL_TABLE), scheduled_clock(as_of, zone))


def recent_window_mail(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Mail records of a first poll: the five minutes up to as_of."""
    return recent_window(as_lake(spark, data).table(MAIL_TABLE), scheduled_clock(as_of, zone))


def resume_window_mail(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Mail records of a resumed poll: from the saved cursor to as_of."""
    lake, clock = as_lake(spark, data), scheduled_clock(as_of, zone)
    return resume_window(lake.table(MAIL_TABLE), poll_start(lake, clock), clock)


def freshness_guard_mail(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """The resumed poll's records whose end time is within a day of as_of."""
    clock = scheduled_clock(as_of, zone)
    lake = as_lake(spark, data)
    return freshness_guard(resume_window(lake.table(MAIL_TABLE), poll_start(lake, clock), clock), clock)


def filter_equals_unix(spark: SparkSession, data: str) -> DataFrame:
    """Unix logon records passing the Unix source's equality condition."""
    lake = as_lake(spark, data)
    _, classes = load_plan(lake)
    st = classes["Logon Activity"].products["Unix"][0]
    return lake.table(st.table, st.database).where(st.condition())


def filter_in_vpn(spark: SparkSession, data: str) -> DataFrame:
    """VPN records passing the VPN source's membership condition."""
    lake = as_lake(spark, data)
    _, classes = load_plan(lake)
    st = classes["VPN Activity"].products["GateKeeper"][0]
    return lake.table(st.table, st.database).where(st.condition())


# --------------------------------------------------------------- rollups
def mail_occurrence_rollup(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Per sender-recipient pair of the baseline month: first and last occurrence."""
    lake = as_lake(spark, data)
    return occurrence_rollup(baseline_window(mail_rows(lake), scheduled_clock(as_of, zone)), PAIR)


def rollup_newest_first(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """The pair rollup, newest first occurrence first."""
    return newest_first(mail_occurrence_rollup(spark, as_lake(spark, data), as_of, zone))


def account_rollup_union(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Per-table (administrator, account) rollups of the directory product, stacked."""
    lake = as_lake(spark, data)
    _, classes = load_plan(lake)
    clock = scheduled_clock(as_of, zone)
    rollups = [
        occurrence_rollup(baseline_window(lake.table(t.table, t.database).where(t.condition()), clock),
                          ["attacker_user_name", "target_user_name"])
        for t in classes["User Account Management"].products["Directory"]
    ]
    return union_rollups(rollups)


# ----------------------------------------------------------- set difference
def mail_novel_pairs(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Pairs of the resumed poll that the raw baseline month lacks (null equals
    null; null senders kept)."""
    lake = as_lake(spark, data)
    clock = scheduled_clock(as_of, zone)
    recent = mail_recent(lake, clock).select(*PAIR).distinct()
    known = baseline_window(mail_rows(lake), clock).where(F.col(EVENT_TIME) < ts_lit(poll_start(lake, clock)))
    return novel_keys(recent, known, PAIR)


# ----------------------------------------------------------- detection polls
def _poll(spark, data, rule_code, as_of, zone, columns, **kw) -> DataFrame:
    alerts, _ = poll_once(spark, data, rule_code, scheduled_clock(as_of, zone), **kw)
    if alerts is None:
        return Detection.load(spark, data, scheduled_clock(as_of, zone)).empty_alerts(columns)
    return alerts.select(*columns)


def mail_detect_first_run(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                          state_dir: str | None = None) -> DataFrame:
    """EM1's first poll (no cursor): pairs of the last five minutes the stored
    baseline lacks. Stores the alerts, then saves the cursor."""
    return _poll(spark, data, "EM1", as_of, zone, MAIL_ALERT_COLUMNS, first_run=True, state_dir=state_dir)


def mail_detect_resume(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                       state_dir: str | None = None) -> DataFrame:
    """EM1 resumed from the saved cursor against the stored baseline. Stores the
    alerts, then replaces the cursor."""
    return _poll(spark, data, "EM1", as_of, zone, MAIL_ALERT_COLUMNS, state_dir=state_dir)


def mail_detect_raw_baseline(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                             state_dir: str | None = None) -> DataFrame:
    """EM1 resumed from the cursor with known pairs from the raw mail month,
    as for a class without a stored baseline."""
    return _poll(spark, data, "EM1", as_of, zone, MAIL_ALERT_COLUMNS, baseline="raw", state_dir=state_dir)


def mail_new_server_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """EM3: senders on a relay server the stored baseline has not recorded for them."""
    det = Detection.load(spark, data, scheduled_clock(as_of, zone))
    return det.alerts_of("EM3", MAIL_ALERT_COLUMNS)


def mail_burst_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """EM2: senders with more recent mail than the rule's threshold, beside their
    stored baseline count."""
    det = Detection.load(spark, data, scheduled_clock(as_of, zone))
    return det.alerts_of("EM2", ["sender_address", "recent_count", "baseline_count", EVENT_TIME, "anomaly"])


def resume_alerts(spark: SparkSession, data: str | Lake, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """EM1 alerts of the resumed poll as a plan (no state written)."""
    det = Detection.load(spark, as_lake(spark, data), scheduled_clock(as_of, zone))
    return det.alerts_of("EM1", MAIL_ALERT_COLUMNS)


def alerts_by_target(spark: SparkSession, data: str | Lake, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """EM1 alerts ordered by their subject, the sender."""
    return order_by_target(resume_alerts(spark, data, as_of, zone), "sender_address")


def anomaly_report(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE, n: int = 20) -> DataFrame:
    """The analyst report: the ``n`` newest EM1 alerts."""
    return top_alerts(resume_alerts(spark, data, as_of, zone), ("sender_address", "recipient_address"), n)


def latest_occurrence(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """The newest recent mail time a cursor would advance to; no row if none."""
    return newest_time(mail_recent(as_lake(spark, data), scheduled_clock(as_of, zone)))


def empty_baseline_guard(spark: SparkSession, data: str, as_of: str = "2026-02-01 15:00:00", zone: str = RUN_ZONE,
                         start_utc: str = "2026-02-01 00:00:00") -> DataFrame:
    """EM1 against the raw baseline at a time whose baseline month holds no
    events: the detector reports nothing instead of flagging every pair."""
    clock = scheduled_clock(as_of, zone)
    start = dt.datetime.fromisoformat(start_utc).replace(tzinfo=dt.timezone.utc)
    det = Detection.load(spark, data, clock, cursors=None)
    det.cursors = {(MAIL_CLASS, MAIL_PRODUCT, MAIL_TABLE): start}
    return det.alerts_of("EM1", MAIL_ALERT_COLUMNS, baseline="raw")


# ------------------------------------------------------------- analyst views
def flagged_sender_activity(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """All recent mail of each flagged pair's sender, one row per (pair, record).
    The join is on the sender alone; a bulk sender's pairs and records are split
    over tasks, which also keeps the written result small."""
    lake = as_lake(spark, data)
    flagged = resume_alerts(spark, lake, as_of, zone).select(
        "sender_address", F.col("recipient_address").alias("flagged_recipient"))
    recent = mail_recent(lake, scheduled_clock(as_of, zone)).select(
        "sender_address", "record_id", "recipient_address", *MAIL_CONTEXT, EVENT_TIME)
    return tiled_join(recent, flagged, ["sender_address"]).select(
        "sender_address", "flagged_recipient", "record_id", "recipient_address", *MAIL_CONTEXT, EVENT_TIME)


def sender_novel_fanout(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Per flagged sender: alerts raised, and distinct recent recipients (null counts once)."""
    lake = as_lake(spark, data)
    alerts = resume_alerts(spark, lake, as_of, zone).groupBy("sender_address").agg(
        F.count(F.lit(1)).alias("novel_recipients"))
    recent = mail_recent(lake, scheduled_clock(as_of, zone))
    recipients = (
        recent.select("sender_address", "recipient_address").distinct()
        .groupBy("sender_address").agg(F.count(F.lit(1)).alias("recent_recipients"))
    )
    return alerts.join(recipients, "sender_address", "left").select(
        "sender_address", "novel_recipients", F.coalesce("recent_recipients", F.lit(0)).alias("recent_recipients"))


def mail_pair_history(spark: SparkSession, data: str) -> DataFrame:
    """First-contact index over the whole mail history, per pair: first and last
    time, rows (repeats included) and distinct records."""
    rows = mail_rows(as_lake(spark, data)).where(F.col(EVENT_TIME).isNotNull())
    # Exact distinct records per pair: de-duplicate (pair, record) first, so the
    # count is a plain sum and a hot pair is pre-aggregated on the map side.
    per_record = rows.groupBy(*PAIR, "record_id").agg(
        F.min(EVENT_TIME).alias("f"), F.max(EVENT_TIME).alias("l"), F.count(F.lit(1)).alias("n"))
    return per_record.groupBy(*PAIR).agg(
        F.min("f").alias("first_seen"), F.max("l").alias("last_seen"),
        F.sum("n").cast("bigint").alias("events"), F.count("record_id").cast("bigint").alias("records"))


def dormant_pair_return(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Raw-baseline EM1 alerts whose pair was last seen before the baseline month."""
    lake = as_lake(spark, data)
    clock = scheduled_clock(as_of, zone)
    det = Detection.load(spark, lake, clock)
    alerts = det.alerts_of("EM1", [*PAIR, EVENT_TIME], baseline="raw")
    lo, _ = clock.baseline_bounds()
    history = time_window(mail_rows(lake), None, lo - dt.timedelta(microseconds=1))
    # One row per pair before anything is shuffled to the alerts.
    history = history.groupBy(*PAIR).agg(F.max(EVENT_TIME).alias("last_seen_before"))
    seen = (
        history.join(alerts.select(*[F.col(c).alias("_a_" + c) for c in PAIR]),
                     F.col("sender_address").eqNullSafe(F.col("_a_sender_address"))
                     & F.col("recipient_address").eqNullSafe(F.col("_a_recipient_address")), "left_semi")
    )
    return left_join_null_safe(alerts, seen, PAIR).where(F.col("last_seen_before").isNotNull()).select(
        *PAIR, EVENT_TIME, "last_seen_before")


# ------------------------------------------------------------- row checks
CONDITION_REASONS = {"event_id": "event_kind", "device_product": "product"}


def quarantine_reasons(lake: Lake, clock: RunClock) -> DataFrame:
    """Every mail record with the first check that keeps it from EM1's resumed
    poll, or null when it is accepted."""
    st = _mail_source(lake)
    cursor = poll_start(lake, clock)
    ts = F.col(EVENT_TIME)
    reason = F.when(ts.isNull(), F.lit("no_timestamp"))
    ordered = [c for c in CONDITION_REASONS if c in st.conditions]
    ordered += sorted(c for c in st.conditions if c not in CONDITION_REASONS)
    for column in ordered:
        values = st.conditions[column]
        ok = F.coalesce(F.col(column).isin(*values), F.lit(False)) if values else F.lit(False)
        reason = reason.when(~ok, F.lit(CONDITION_REASONS.get(column, column)))
    reason = (
        reason.when((ts < ts_lit(cursor)) | (ts > ts_lit(clock.as_of)), F.lit("outside_window"))
        .when(~F.coalesce(F.col("end_time") > ts_lit(clock.freshness_floor()), F.lit(False)), F.lit("stale"))
        .when(F.col("sender_address").isNull(), F.lit("no_sender"))
    )
    return lake.table(st.table, st.database).withColumn("reason", reason)


def mail_event_quarantine(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                          state_dir: str | None = None) -> DataFrame:
    """Why each mail record does or does not reach EM1's resumed poll. Rejected
    records are written apart from accepted ones (one write, split by status)."""
    root = state_root(spark, state_dir)
    checked = quarantine_reasons(as_lake(spark, data), scheduled_clock(as_of, zone))
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    checked.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(f"{root}/checked")
    return spark.read.parquet(f"{root}/checked").select("record_id", "ingested_at", "reason")


def event_scan_mail(spark: SparkSession, data: str) -> DataFrame:
    """The mail table as the jobs' typed input, after checking that the columns
    of the declared schema and of the class's valid rules exist with their types."""
    return checked_scan(as_lake(spark, data), MAIL_TABLE, MAIL_CLASS)


# ------------------------------------------------------------- alert store
def anomaly_sink_merge(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                       state_dir: str | None = None) -> DataFrame:
    """A first poll, a resumed poll and a replay of it, appended to one alert
    table. Appends skip stored identities, so the replay adds nothing."""
    root = state_root(spark, state_dir)
    clock = scheduled_clock(as_of, zone)
    alerts = PollState(spark, f"{root}/alerts-table")
    run_rule_poll(spark, data, "EM1", clock, PollState(spark, f"{root}/first"), first_run=True)
    first = PollState(spark, f"{root}/first").alerts.read()
    alerts.alerts.append(first)
    for attempt in ("resume", "replay"):
        st = PollState(spark, f"{root}/{attempt}")
        run_rule_poll(spark, data, "EM1", clock, st)
        alerts.alerts.append(st.alerts.read())
    return alerts.alerts.read().select("anomaly_class", "product", *MAIL_ALERT_COLUMNS, "uuid")


def mail_novelty_approx(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                        buckets: int = 1 << 20) -> DataFrame:
    """EM1 against a baseline too large to hold or shuffle whole.

    The recent pairs are hashed into ``buckets`` fingerprint slots; the set of
    occupied slots is bounded by ``buckets`` whatever the data size, so it is
    broadcast safely. Baseline rows whose slot is empty cannot match a recent
    pair and are dropped during the scan; only the rest is compared exactly.
    No novel pair is ever lost, and a known pair is never flagged."""
    clock = scheduled_clock(as_of, zone)
    det = Detection.load(spark, data, clock)
    if not det.has_rule("EM1"):
        return det.empty_alerts(MAIL_ALERT_COLUMNS)
    recent = det.recent(MAIL_CLASS, MAIL_PRODUCT, ["sender_address", "server_hostname", "recipient_address",
                                                    "message_id", "client_hostname", "event_id", "device_product"])
    known = det.known(MAIL_CLASS, MAIL_PRODUCT, PAIR)

    def slot(df):
        return df.withColumn("_slot", F.pmod(F.xxhash64(F.to_json(F.array(*[F.col(c) for c in PAIR]))),
                                            F.lit(buckets)))

    slots = slot(recent.where(F.col("sender_address").isNotNull()).select(*PAIR)).select("_slot").distinct()
    candidates = slot(known).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")
    out = detect_novel(recent, candidates, PAIR, "sender_address", MAIL_CONTEXT, det.rule("EM1").name,
                       guard_empty=False)
    if known.isEmpty():
        out = out.where(F.lit(False))
    return out.select(*MAIL_ALERT_COLUMNS)



def alert_evidence(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """The raw records behind each EM1 alert of the resumed poll: every recent
    record with the alert's sender-recipient pair (null matching null), for an
    analyst confirming or dismissing it. Salted on the pair against hot pairs."""
    lake = as_lake(spark, data)
    alerts = resume_alerts(spark, lake, as_of, zone).select(*PAIR, F.col(EVENT_TIME).alias("alert_time"))
    recent = mail_recent(lake, scheduled_clock(as_of, zone)).select(
        "record_id", "ingested_at", *PAIR, *MAIL_CONTEXT, EVENT_TIME)
    # Null-safe pair match as an equi-join: encode the pair once on both sides.
    pair = F.to_json(F.array(*[F.col(c) for c in PAIR]))
    joined = salted_join(recent.withColumn("_pair", pair), alerts.withColumn("_pair", pair).drop(*PAIR), ["_pair"])
    return joined.select(*PAIR, "alert_time", "record_id", "ingested_at", *MAIL_CONTEXT, EVENT_TIME)
