"""Rule-driven jobs over every class: detection, cursors, tuning and sizing."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.keys import key_array
from firstsight.functions.time import ts_lit
from firstsight.operators.detect import known_among
from firstsight.operators.joins import anti_join_null_safe
from firstsight.operators.windows import baseline_window
from firstsight.plans.detection import CURSOR_KEY, CURSOR_SCHEMA, LONG_ALERT_COLUMNS, Detection
from firstsight.plans.polls import PollState, run_all_rules_poll
from firstsight.plans.schedule import RUN_AS_OF, RUN_ZONE, scheduled_clock
from firstsight.sources.catalog import resolve_sources
from firstsight.sources.rules import normalize_rules
from firstsight.sources.store import state_root
from firstsight.sources.tables import EVENT_TIME, Lake, as_lake

_KEY = ["rule_code", "key"]
log = logging.getLogger(__name__)


def _detection(spark, data, as_of, zone) -> Detection:
    return Detection.load(spark, data, scheduled_clock(as_of, zone))


# ------------------------------------------------------------ single rules
def _rule(spark, data, code, columns, as_of, zone) -> DataFrame:
    det = _detection(spark, data, as_of, zone)
    if not det.has_rule(code):
        log.warning("rule %s is not valid in the rule table; it raises no alerts", code)
        return det.empty_alerts(columns)
    return det.rule_alerts(code).select(*columns)


def logon_new_host_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """LG1: a user logging on to a host not seen for that user in the past month."""
    return _rule(spark, data, "LG1", ["product", "target_user_name", "device_host", "logon_type",
                                      "attacker_address", "event_class_id", EVENT_TIME, "anomaly"], as_of, zone)


def logon_new_type_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """LG2: a user using a logon type on a host for the first time in a month."""
    return _rule(spark, data, "LG2", ["product", "target_user_name", "device_host", "logon_type",
                                      "attacker_address", "event_class_id", EVENT_TIME, "anomaly"], as_of, zone)


def vpn_new_address_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """VP1: a VPN user connecting from a client address new for that user."""
    return _rule(spark, data, "VP1", ["target_user_name", "attacker_address", "target_address", "device_host",
                                      "operation", EVENT_TIME, "anomaly"], as_of, zone)


def account_new_target_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """UA1: an administrator changing an account they have not changed in a month."""
    return _rule(spark, data, "UA1", ["attacker_user_name", "target_user_name", "action", "device_host",
                                      EVENT_TIME, "anomaly"], as_of, zone)


def group_new_group_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """GM1: an administrator changing a security group they have not touched in a month."""
    return _rule(spark, data, "GM1", ["attacker_user_name", "group_name", "target_user_name", "action",
                                      "device_host", EVENT_TIME, "anomaly"], as_of, zone)


def logon_storm_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """LG3: accounts with more logon records in one poll than the rule's threshold."""
    return _rule(spark, data, "LG3", ["product", "target_user_name", "recent_count", "baseline_count",
                                      EVENT_TIME, "anomaly"], as_of, zone)


# ------------------------------------------------------------ all rules
def all_rules_detect(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                     state_dir: str | None = None) -> DataFrame:
    """The rule-driven detection run: every valid rule against each product of
    its class, alerts stored, then every polled table's cursor advanced."""
    state = PollState(spark, state_root(spark, state_dir))
    run_all_rules_poll(spark, data, scheduled_clock(as_of, zone), state)
    return state.alerts.read().select(*LONG_ALERT_COLUMNS)


def cursor_advance(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                   state_dir: str | None = None) -> DataFrame:
    """The cursor table after a poll of all sources, committed after the alerts."""
    state = PollState(spark, state_root(spark, state_dir))
    run_all_rules_poll(spark, data, scheduled_clock(as_of, zone), state)
    return state.cursors.read(CURSOR_SCHEMA)


def cursor_read(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Each polled source's recent-window start: its saved cursor, or a
    five-minute first run where none is usable."""
    lake = as_lake(spark, data)
    clock = scheduled_clock(as_of, zone)
    catalog = resolve_sources(lake.table("event_sources"), normalize_rules(lake.table("anomaly_rules")))
    polled = catalog.where(~F.col("is_store") & F.col("has_rules")).select(*CURSOR_KEY)
    saved = lake.table("poll_cursors").groupBy(*CURSOR_KEY).agg(F.max("last_occurrence").alias("cursor"))
    return polled.join(saved, list(CURSOR_KEY), "left").select(
        *CURSOR_KEY, "cursor",
        F.coalesce("cursor", ts_lit(clock.first_run_start())).alias("window_start"),
        ts_lit(clock.as_of).alias("window_end"),
        F.col("cursor").isNull().alias("first_run"))


def resume_from_texts(spark: SparkSession, data: str | Lake, texts: DataFrame, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                      state_dir: str | None = None) -> DataFrame:
    """Take over the cursors that an earlier release left as ISO-8601 ``texts`` (one column
    ``last_occurrence`` beside class, product and table): save them as instants in the
    present cursor store, and show per polled source where it resumes and how many rows
    wait there. Such texts end at the millisecond, so a cursor's own millisecond is read
    again and nothing is skipped."""
    lake, clock = as_lake(spark, data), scheduled_clock(as_of, zone)
    state = PollState(spark, state_root(spark, state_dir))
    det = Detection.load(spark, lake, clock, cursors=texts)
    # One row per source: state of fixed size.
    taken = [(*key, cursor) for key, cursor in sorted(det.cursors.items())]
    state.cursors.commit(spark.createDataFrame(taken, CURSOR_SCHEMA).coalesce(1))
    rows = []
    for table in det.polled_tables():
        source = (table.anomaly_class, table.product, table.table)
        waiting = det.table_recent(table, []) if lake.available(table.table, table.database) else spark.createDataFrame([], "none int")
        rows.append(waiting.agg(F.count(F.lit(1)).alias("recent_rows")).select(
            *[F.lit(v).alias(c) for c, v in zip(CURSOR_KEY, source, strict=True)],
            (ts_lit(det.cursors[source]) if source in det.cursors else F.lit(None).cast("timestamp")).alias("cursor"),
            ts_lit(det.window_start(table)).alias("window_start"), "recent_rows"))
    empty = spark.createDataFrame([], CURSOR_SCHEMA.replace("last_occurrence", "cursor") + ", window_start timestamp, recent_rows bigint")
    return reduce(DataFrame.unionByName, rows, empty)


# ------------------------------------------------------------ tuning and sizing
def _products(det: Detection):
    for cls in sorted({r.anomaly_class for r in det.rules}):
        if cls in det.classes:
            for product in sorted(det.classes[cls].products):
                yield cls, product


def rule_novelty_ratio(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Per listlike rule and product: distinct recent keys, how many are novel,
    and the novel share (null when there are no recent keys)."""
    det = _detection(spark, data, as_of, zone)
    outs, grid = [], []
    for cls, product in _products(det):
        stats, known, rules, empty = det.class_keys(cls, product)
        listlike = [r.rule_code for r in rules if r.type == "listlike"]
        if not listlike:
            continue
        grid += [(code, product) for code in listlike]
        keys = stats.where(F.col("rule_code").isin(*listlike)).select(*_KEY)
        novel = anti_join_null_safe(keys, known_among(known, keys, _KEY), _KEY)
        if empty:
            novel = novel.where(F.lit(False))
        outs.append(
            keys.groupBy("rule_code").agg(F.count(F.lit(1)).alias("recent_keys"))
            .join(novel.groupBy("rule_code").agg(F.count(F.lit(1)).alias("novel_keys")), "rule_code", "left")
            .withColumn("product", F.lit(product)))
    grid_df = spark.createDataFrame(grid, "rule_code string, product string")
    counts = reduce(DataFrame.unionByName, outs)
    out = grid_df.join(counts, ["rule_code", "product"], "left").select(
        "rule_code", "product",
        F.coalesce("recent_keys", F.lit(0)).cast("bigint").alias("recent_keys"),
        F.coalesce("novel_keys", F.lit(0)).cast("bigint").alias("novel_keys"))
    return out.withColumn("ratio", F.when(F.col("recent_keys") > 0, F.col("novel_keys") / F.col("recent_keys")))


def baseline_key_count_approx(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                              lg_nominal_entries: int = 14) -> DataFrame:
    """Approximate distinct keys per listlike rule and product in the baseline
    month of raw events, for capacity planning. A theta sketch per rule: exact
    below 2**lg_nominal_entries keys, about 1% relative error above, and
    mergeable across partitions, so no key set is ever collected."""
    det = _detection(spark, data, as_of, zone)
    outs, grid = [], []
    for cls, product in _products(det):
        rules = [r for r in det.class_rules(cls) if r.type == "listlike" and det.runnable(r, product)]
        if not rules:
            continue
        grid += [(r.rule_code, product) for r in rules]
        cols = sorted({f for r in rules for f in r.fields})
        rows = reduce(DataFrame.unionByName, [
            baseline_window(det.events(t), det.clock).select(*cols)
            for t in det.classes[cls].products[product]])
        per_rule = F.array(*[F.struct(F.lit(r.rule_code).alias("rule_code"),
                                      F.to_json(key_array(r.fields)).alias("k")) for r in rules])
        outs.append(
            rows.select(F.inline(per_rule))
            .groupBy("rule_code")
            .agg(F.expr(f"theta_sketch_estimate(theta_sketch_agg(k, {int(lg_nominal_entries)}))").alias("approx_keys"))
            .select("rule_code", F.lit(product).alias("product"), F.col("approx_keys").cast("bigint")))
    # A product without events in the month has no keys, not no row.
    every = spark.createDataFrame(grid, "rule_code string, product string")
    if not outs:
        return every.withColumn("approx_keys", F.lit(0).cast("bigint"))
    return every.join(reduce(DataFrame.unionByName, outs), ["rule_code", "product"], "left").fillna(0, ["approx_keys"])


def alert_subjects(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Every account or address that the poll flagged, over all sources, with the
    rules and classes that flagged it."""
    det = Detection.load(spark, data, scheduled_clock(as_of, zone))
    targets = spark.createDataFrame([(r.rule_code, r.target_field) for r in det.rules], "rule_code string, target string")
    # One row per rule: bounded by the rule sheet.
    flagged = det.all_alerts().join(F.broadcast(targets), "rule_code").withColumn("subject", F.col("key")[F.col("target")])
    return flagged.groupBy("subject").agg(
        F.count(F.lit(1)).alias("alerts"), F.array_sort(F.collect_set("rule_code")).alias("rules"),
        F.array_sort(F.collect_set("anomaly_class")).alias("classes"),
        F.min(EVENT_TIME).alias("first_alert"), F.max(EVENT_TIME).alias("last_alert"))


def source_high_water_marks(spark: SparkSession, data: str) -> DataFrame:
    """Per event table of the source map (stores aside; tables that cannot be
    read are skipped): row count, newest event and ingest times, and rows
    without an event time, over the whole table."""
    det = Detection.load(spark, data, scheduled_clock(), cursors=None)
    tables = sorted({(t.table, t.database) for cs in det.classes.values()
                     for ts in cs.products.values() for t in ts})
    outs = [
        det.lake.table(name, database).agg(
            F.count(F.lit(1)).alias("row_count"), F.max(EVENT_TIME).alias("max_timestamp"),
            F.max("ingested_at").alias("max_ingested_at"),
            F.count_if(F.col(EVENT_TIME).isNull()).alias("null_timestamps"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, database in tables if det.lake.exists(name, database)
    ]
    return reduce(DataFrame.unionByName, outs)


def cursor_lag(spark: SparkSession, data: str) -> DataFrame:
    """Per polled source: its saved cursor, the newest event and ingest times of
    its qualifying rows, and how many seconds of events lie beyond the cursor,
    to spot stalled polls before alerts go missing."""
    det = Detection.load(spark, data, scheduled_clock(), cursors=None)
    saved = det.lake.table("poll_cursors").where(F.col("last_occurrence").isNotNull()).groupBy(*CURSOR_KEY).agg(
        F.max("last_occurrence").alias("cursor"))
    parts = [
        det.lake.table(t.table, t.database).where(t.condition()).agg(
            F.max(EVENT_TIME).alias("newest_event"), F.max("ingested_at").alias("newest_ingest"))
        .select(F.lit(t.anomaly_class).alias("anomaly_class"), F.lit(t.product).alias("product"),
                F.lit(t.table).alias("table_name"), "newest_event", "newest_ingest")
        for t in det.polled_tables()
    ]
    newest = reduce(DataFrame.unionByName, parts)
    # One row per polled source on both sides: the join is of configuration size.
    out = newest.join(F.broadcast(saved), list(CURSOR_KEY), "left")
    lag = F.unix_micros("newest_event") - F.unix_micros("cursor")
    return out.select(*CURSOR_KEY, "cursor", "newest_event", "newest_ingest",
                      F.when(F.col("cursor").isNotNull(), lag / F.lit(1_000_000.0)).alias("lag_seconds"))
