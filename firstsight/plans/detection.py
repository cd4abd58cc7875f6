"""Rule-driven detection plans.

A ``Detection`` holds what a poll needs: the tables, the run clock, the valid
rules, the resolved source map and the cursors. From them it builds

* per-rule plans with context columns (``rule_alerts``), and
* a long-format plan that evaluates every rule of a class in one pass
  (``class_alerts``): each recent row is expanded once per rule into
  ``(rule_code, key)``, and a single aggregation serves all rules. The number
  of scans and shuffles does not grow with the number of rules.

Windows: recent rows of a table lie in [its cursor, as_of] (a first run, with no
cursor, in [as_of - 5 minutes, as_of]) with ``end_time > as_of - 1 day``. Known
keys come from the class's stored baseline when one is configured, else from
the product's own events, both limited to the baseline month and to times
before the recent window starts, so an event cannot hide itself. The stored
baseline is the newest snapshot of the daily baseline job, if ``stores`` names a
folder that has one, else the table of the source map.

A poll that moves cursors sets ``keep``: the recent rows are reduced to one row per
table and key, written once, and both the alerts and the new cursors come from
what was written. So a row that arrives during the poll is left for the next one.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from firstsight.functions.keys import key_array
from firstsight.functions.time import RunClock, cursor_from_text
from firstsight.operators.conditions import alias_fields
from firstsight.operators.detect import detect_count, detect_novel, earliest_rows, known_among
from firstsight.operators.joins import anti_join_null_safe
from firstsight.operators.windows import baseline_window, before, freshness_guard, time_window
from firstsight.sources.catalog import ClassSources, SourceTable, load_plan
from firstsight.sources.rules import Rule, class_columns
from firstsight.sources.store import class_store
from firstsight.sources.tables import END_TIME, EVENT_TIME, Lake

log = logging.getLogger(__name__)

CURSOR_KEY = ("anomaly_class", "product", "table_name")
CURSOR_SCHEMA = "anomaly_class string, product string, table_name string, last_occurrence timestamp"
LONG_ALERT_COLUMNS = ("anomaly_class", "product", "rule_code", "anomaly", "key", EVENT_TIME)


def read_cursors(cursor_table: DataFrame | None) -> dict[tuple[str, str, str], dt.datetime]:
    """Greatest non-null saved position per (class, product, table). One row
    per source: state of fixed size, collected for planning. Positions may be
    instants or ISO-8601 text."""
    if cursor_table is None:
        return {}
    if isinstance(cursor_table.schema["last_occurrence"].dataType, StringType):
        cursor_table = cursor_table.withColumn("last_occurrence", cursor_from_text(F.col("last_occurrence")))
    rows = (
        cursor_table.coalesce(1).where(F.col("last_occurrence").isNotNull())
        .groupBy(*CURSOR_KEY).agg(F.unix_micros(F.max("last_occurrence")).alias("us")).collect()
    )
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return {(r.anomaly_class, r.product, r.table_name): epoch + dt.timedelta(microseconds=r.us) for r in rows}


def saved_cursors(lake: Lake) -> dict[tuple[str, str, str], dt.datetime]:
    """The lake's saved poll positions (``poll_cursors``), read once per lake."""
    if "cursors" not in lake.memo:
        lake.memo["cursors"] = read_cursors(lake.table("poll_cursors"))
    return lake.memo["cursors"]


@dataclass
class Detection:
    lake: Lake
    clock: RunClock
    rules: list[Rule]
    classes: dict[str, ClassSources]
    cursors: dict[tuple[str, str, str], dt.datetime] = field(default_factory=dict)
    freshness: bool = True
    ingested_by: dt.datetime | None = None
    stores: str | None = None
    keep: Callable[[DataFrame], DataFrame] | None = None
    positions: list[DataFrame] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, data: str | Lake, clock: RunClock,
             cursors: DataFrame | None | str = "saved", **kw) -> Detection:
        """Plan a poll. ``cursors="saved"`` reads the lake's ``poll_cursors``;
        ``None`` plans a first run; a DataFrame supplies cursor rows."""
        lake = data if isinstance(data, Lake) else Lake(spark, data)
        rules, classes = load_plan(lake)
        saved = dict(saved_cursors(lake)) if isinstance(cursors, str) else read_cursors(cursors)
        return cls(lake, clock, rules, classes, saved, **kw)

    # ---------------------------------------------------------------- sources
    def rule(self, rule_code: str) -> Rule:
        for r in self.rules:
            if r.rule_code == rule_code:
                return r
        raise ValueError(f"no valid rule {rule_code!r}")

    def has_rule(self, rule_code: str) -> bool:
        return any(r.rule_code == rule_code for r in self.rules)

    def empty_alerts(self, columns: list[str]) -> DataFrame:
        """No alerts, typed like the event columns they would carry; the result of
        a job whose rule failed validation and is kept out of detection."""
        types = {"recent_count": LongType(), "baseline_count": LongType()}
        for cs in self.classes.values():
            for tables in cs.products.values():
                for t in tables:
                    if self.lake.available(t.table, t.database):
                        for f in self.lake.schema(t.table, t.database).fields:
                            types.setdefault(f.name, f.dataType)
        schema = StructType([StructField(c, types.get(c, StringType()), True) for c in columns])
        return self.lake.spark.createDataFrame([], schema)

    def alerts_of(self, rule_code: str, columns: list[str], **kw) -> DataFrame:
        """``columns`` of a rule's alerts; none if the rule failed validation."""
        if not self.has_rule(rule_code):
            return self.empty_alerts(columns)
        return self.rule_alerts(rule_code, **kw).select(*columns)

    def class_rules(self, anomaly_class: str) -> list[Rule]:
        return [r for r in self.rules if r.anomaly_class == anomaly_class]

    def window_start(self, st: SourceTable) -> dt.datetime:
        cursor = self.cursors.get((st.anomaly_class, st.product, st.table))
        return cursor if cursor is not None else self.clock.first_run_start()

    def product_start(self, tables: list[SourceTable]) -> dt.datetime:
        return min(self.window_start(t) for t in tables)

    def table(self, st: SourceTable) -> DataFrame:
        """All rows of an event table, under the column names that rules use."""
        return alias_fields(self.lake.table(st.table, st.database))

    def events(self, st: SourceTable) -> DataFrame:
        """A table's rows that count for its product (its conditions), as seen by
        the poll (only rows ingested by then, when the poll replays a schedule)."""
        df = self.table(st).where(st.condition())
        if self.ingested_by is not None:
            df = time_window(df, None, self.ingested_by, "ingested_at")
        return df

    def table_recent(self, st: SourceTable, columns: list[str]) -> DataFrame:
        """A table's recent rows: its conditions, its window and the freshness guard."""
        df = time_window(self.events(st), self.window_start(st), self.clock.as_of)
        if self.freshness:
            df = freshness_guard(df, self.clock)
        return df.select(*columns, EVENT_TIME)

    def recent(self, anomaly_class: str, product: str, columns: list[str]) -> DataFrame:
        tables = self.classes[anomaly_class].products[product]
        return reduce(DataFrame.unionByName, [self.table_recent(t, columns) for t in tables])

    def read_once(self, anomaly_class: str, product: str, reduced: list[tuple[SourceTable, DataFrame]]) -> DataFrame:
        """The reduced recent rows of a product's tables (each with ``newest``, its newest
        event time) in one DataFrame. With ``keep``, they are written and read back,
        and the tables' new positions are taken from them."""
        rows = reduce(DataFrame.unionByName, [df.withColumn("table_name", F.lit(t.table)) for t, df in reduced])
        if self.keep is not None:
            rows = self.keep(rows)
            self.positions.append(rows.groupBy("table_name").agg(F.max("newest").alias("last_occurrence")).select(
                F.lit(anomaly_class).alias("anomaly_class"), F.lit(product).alias("product"), "table_name", "last_occurrence"))
        return rows

    def recent_keys(self, rule: Rule, product: str, columns: list[str]) -> DataFrame:
        """The recent rows for one rule: as they are, or for a poll that keeps what it
        reads, one per table and key with the context of the earliest and ``events``,
        their number."""
        cls, key = rule.anomaly_class, list(rule.fields)
        if self.keep is None:
            return self.recent(cls, product, columns).withColumn("events", F.lit(1))
        also = {"events": F.count(F.lit(1)), "newest": F.max(EVENT_TIME)}
        return self.read_once(cls, product, [
            (t, earliest_rows(self.table_recent(t, columns), key, columns, also=also)) for t in self.classes[cls].products[product]])

    def snapshot(self, cs: ClassSources, columns: list[str]) -> DataFrame | None:
        """What the baseline job knows of a class: its newest snapshot up to the run's
        day, and the events since that snapshot's day began; without a snapshot, the
        compacted store. None if there is neither, or it lacks one of ``columns``."""
        if self.stores is None:
            return None
        store = class_store(self.lake.spark, self.stores, cs.anomaly_class, cs.store and cs.store.table)
        day = store.newest_day(cs.anomaly_class, self.clock.local_date())
        rows = store.compacted.read() if day is None else store.read(cs.anomaly_class, day)
        if rows is None:
            return None
        # A column that the day lacks reads as null, which would pass for a known value.
        stored = set(rows.columns) if day is None else store.columns(cs.anomaly_class, day) or set(rows.columns)
        if not set(columns) <= stored:
            log.warning("the stored baseline of %s lacks columns of its rules", cs.anomaly_class)
            return None
        rows = rows.withColumnsRenamed({"last_stored": "last_occurrence", "copies": "events"}).select(
            *columns, "first_occurrence", "last_occurrence", "events")
        if day is not None and day < self.clock.local_date():
            since = RunClock.at(dt.datetime.combine(day, dt.time()), self.clock.zone).as_of
            for t in [t for tables in cs.products.values() for t in tables]:
                if self.lake.available(t.table, t.database):
                    later = time_window(self.events(t), since, self.clock.day_start())
                    rows = rows.unionByName(later.select(
                        *columns, F.col(EVENT_TIME).alias("first_occurrence"), F.col(EVENT_TIME).alias("last_occurrence"),
                        F.lit(1).cast("long").alias("events")))
        return rows

    def known(self, anomaly_class: str, product: str, columns: list[str], baseline: str = "auto") -> DataFrame:
        """Known rows for a product, each standing for ``events`` events: the class's
        store (``baseline="auto"`` when configured or written by the baseline job, or
        ``"store"``) or the product's raw events (``"raw"``)."""
        cs = self.classes[anomaly_class]
        tables = cs.products[product]
        store = None if baseline == "raw" else self.snapshot(cs, columns)
        use_store = baseline == "store" or (baseline == "auto" and (cs.store is not None or store is not None))
        if store is None and use_store and baseline == "auto" and not self.lake.available(cs.store.table, cs.store.database):
            log.warning("baseline store %s of %s unreadable; using %s's own events",
                        cs.store.table, anomaly_class, product)
            use_store = False
        if use_store:
            if store is None:
                if cs.store is None:
                    raise ValueError(f"class {anomaly_class!r} has no stored baseline")
                store = self.lake.table(cs.store.table, cs.store.database).where(cs.store.condition())
            # A combination is known by its last occurrence in the month, and only
            # if it began before the poll's window.
            ts = EVENT_TIME if EVENT_TIME in store.columns else "first_occurrence"
            last = "last_occurrence" if "last_occurrence" in store.columns else ts
            rows = before(baseline_window(store, self.clock, last), self.product_start(tables), ts)
            events = F.col("events") if "events" in rows.columns else F.lit(1).cast("long")
            return rows.select(*columns, F.col(ts).alias(EVENT_TIME), events.alias("events"))
        parts = []
        for t in tables:
            rows = before(baseline_window(self.events(t), self.clock), self.window_start(t))
            parts.append(rows.select(*columns, EVENT_TIME, F.lit(1).cast("long").alias("events")))
        return reduce(DataFrame.unionByName, parts)

    def runnable(self, rule: Rule, product: str) -> bool:
        """False (and a warning) when a product table cannot be read or lacks a
        column the rule needs; other rules and products go on."""
        needed = set(rule.fields) | set(rule.req_fields) | {EVENT_TIME, END_TIME}
        for t in self.classes[rule.anomaly_class].products[product]:
            if not self.lake.available(t.table, t.database):
                log.warning("rule %s skipped for %s: no table %s", rule.rule_code, product, t.table)
                return False
            missing = sorted(needed - set(self.table(t).columns))
            if missing:
                log.warning("rule %s skipped for %s/%s: missing %s", rule.rule_code, product, t.table, missing)
                return False
        return True

    def polled_tables(self) -> list[SourceTable]:
        """Event tables of classes with valid rules, in a stable order."""
        out = []
        for cls in sorted({r.anomaly_class for r in self.rules}):
            cs = self.classes.get(cls)
            if cs is None:
                continue
            for product in sorted(cs.products):
                out.extend(cs.products[product])
        return out

    # ------------------------------------------------------- per-rule plans
    def rule_alerts(self, rule_code: str, baseline: str = "auto", guard_empty: bool = True) -> DataFrame:
        """Alerts of one rule over every product of its class, with context.

        Columns: product, the class's recent columns (key first), ``timestamp``
        and ``anomaly``; for an aggregate rule, the key, ``recent_count``,
        ``baseline_count``, ``timestamp`` and ``anomaly``.
        """
        rule = self.rule(rule_code)
        cls = rule.anomaly_class
        recent_cols, _ = class_columns(self.rules, cls)
        outs = []
        for product in sorted(self.classes[cls].products):
            if not self.runnable(rule, product):
                continue
            if rule.type == "listlike":
                context = [c for c in recent_cols if c not in rule.fields]
                out = detect_novel(
                    self.recent_keys(rule, product, recent_cols),
                    self.known(cls, product, list(rule.fields), baseline),
                    list(rule.fields), rule.target_field, context, rule.name, guard_empty=guard_empty,
                ).select(*rule.fields, *context, EVENT_TIME, "anomaly")
            else:
                out = detect_count(
                    self.recent_keys(rule, product, list(rule.fields)),
                    self.known(cls, product, list(rule.fields), baseline),
                    list(rule.fields), rule.target_field, rule.threshold, rule.name, events="events", known_events="events",
                )
            outs.append(out.select(F.lit(product).alias("product"), *out.columns))
        if not outs:
            raise ValueError(f"rule {rule_code} cannot run on any product of {cls!r}")
        return reduce(DataFrame.unionByName, outs)

    # --------------------------------------------------- long-format plans
    def expand_by_rule(self, rows: DataFrame, rules: list[Rule]) -> DataFrame:
        """One row per (input row, rule): rule_code, key array, target value."""
        per_rule = F.array(*[
            F.struct(F.lit(r.rule_code).alias("rule_code"), key_array(r.fields).alias("key"),
                     F.col(r.target_field).cast("string").alias("target"))
            for r in rules
        ])
        return rows.select(F.inline(per_rule), EVENT_TIME)

    def class_keys(self, anomaly_class: str, product: str) -> tuple[DataFrame, DataFrame, list[Rule], bool]:
        """(recent per-rule key stats, known per-rule keys, rules used, baseline empty) for one product.

        Recent stats hold, per (rule_code, key) with a non-null target, the
        earliest time and the row count. Both sides read their tables once for
        all rules of the class."""
        rules = [r for r in self.class_rules(anomaly_class) if self.runnable(r, product)]
        recent_cols, _ = class_columns(rules, anomaly_class)
        # The target is part of the key, so it is one value per group.
        per_table = [
            (t, self.expand_by_rule(self.table_recent(t, recent_cols), rules).groupBy("rule_code", "key").agg(
                F.min(EVENT_TIME).alias(EVENT_TIME), F.max(EVENT_TIME).alias("newest"),
                F.count(F.lit(1)).alias("events"), F.max("target").alias("target")))
            for t in self.classes[anomaly_class].products[product]
        ]
        stats = (
            self.read_once(anomaly_class, product, per_table).where(F.col("target").isNotNull())
            .groupBy("rule_code", "key")
            .agg(F.min(EVENT_TIME).alias(EVENT_TIME), F.sum("events").alias("recent_count"))
        )
        listlike = [r for r in rules if r.type == "listlike"]
        empty = False
        if listlike:
            _, base_cols = class_columns(listlike, anomaly_class)
            rows = self.known(anomaly_class, product, base_cols)
            # Every list rule of the product reads the same known rows: one
            # limit-1 check tells whether the baseline is missing for all of them.
            empty = rows.isEmpty()
            known = self.expand_by_rule(rows, listlike).select("rule_code", "key")
        else:
            known = stats.select("rule_code", "key").where(F.lit(False))
        return stats, known, rules, empty

    def class_alerts(self, anomaly_class: str, product: str) -> DataFrame:
        """All rules of a class against one product, in the long alert format; None
        if no rule can run on it."""
        if not any(self.runnable(r, product) for r in self.class_rules(anomaly_class)):
            return None
        stats, known, rules, empty_baseline = self.class_keys(anomaly_class, product)
        meta = self.lake.spark.createDataFrame(
            [(r.rule_code, r.name, r.type, r.threshold, list(r.fields)) for r in rules],
            "rule_code string, anomaly string, type string, threshold bigint, names array<string>")
        stats = stats.join(F.broadcast(meta), "rule_code")  # one row per rule: bounded
        listlike = stats.where(F.col("type") == "listlike")
        novel = anti_join_null_safe(listlike, known_among(known, listlike, ["rule_code", "key"]), ["rule_code", "key"])
        if empty_baseline:
            # A missing baseline yields no list alerts, not every recent key.
            novel = novel.where(F.lit(False))
        bursts = stats.where((F.col("type") == "aggregate") & (F.col("recent_count") > F.col("threshold")))
        return novel.unionByName(bursts).select(
            F.lit(anomaly_class).alias("anomaly_class"), F.lit(product).alias("product"), "rule_code",
            "anomaly", key_map_expr().alias("key"), EVENT_TIME)

    def all_alerts(self) -> DataFrame:
        """Every valid rule of every class with rules, against each product."""
        outs = []
        for cls in sorted({r.anomaly_class for r in self.rules}):
            if cls not in self.classes:
                continue
            for product in sorted(self.classes[cls].products):
                out = self.class_alerts(cls, product)
                if out is not None:
                    outs.append(out)
        empty = self.lake.spark.createDataFrame(
            [], "anomaly_class string, product string, rule_code string, anomaly string, key map<string,string>, timestamp timestamp")
        return reduce(DataFrame.unionByName, outs) if outs else empty

    def new_cursors(self, old: DataFrame | None, tables: list[SourceTable] | None = None) -> DataFrame:
        """The cursor table after this poll: the newest qualifying time among the rows
        that were tested, for each of ``tables`` (by default all polled ones);
        unchanged where nothing qualified or no rule could run."""
        tables = self.polled_tables() if tables is None else tables
        listed = self.lake.spark.createDataFrame(
            [(t.anomaly_class, t.product, t.table, None) for t in tables], CURSOR_SCHEMA)
        fresh = reduce(DataFrame.unionByName, self.positions, listed)
        if old is not None:
            fresh = fresh.unionByName(old.select(*CURSOR_KEY, "last_occurrence"))
        # New positions are never older than the cursor they start from, so the
        # greatest non-null value per source is the advanced cursor. One row per
        # source: a single partition, no shuffle.
        return fresh.coalesce(1).groupBy(*CURSOR_KEY).agg(F.max("last_occurrence").alias("last_occurrence"))


def key_map_expr():
    """Field name -> value map of a long-format key."""
    return F.map_from_arrays(F.col("names"), F.col("key"))
