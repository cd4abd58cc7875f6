"""The source map: which tables hold each class's events, and their row conditions.

A row of ``event_sources`` says that rows of ``table_name`` count for
``(anomaly_class, product)`` when ``filter_column IN filter_values``; several
rows of one table are ANDed, a null column means no condition and an empty list
matches nothing. The product ``Universal`` names a class's stored baseline.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.text import clean_cell
from firstsight.sources.rules import Rule, normalize_rules, valid_rules
from firstsight.sources.tables import END_TIME, EVENT_TIME, Lake, as_lake

STORE_PRODUCT = "Universal"
SOURCE_KEY = ("anomaly_class", "product", "table_name")


def resolve_sources(sources: DataFrame, rule_table: DataFrame | None = None,
                    rule_classes: list[str] | None = None) -> DataFrame:
    """One row per (class, product, table) with its conditions as a map of
    column -> allowed values (lists of one column intersect; distinct, ascending).
    ``has_rules`` comes from the valid rules of ``rule_table``, or from the
    already known ``rule_classes``."""
    empty = F.array().cast("array<string>")
    # The source map is configuration of fixed size: in one partition the two
    # groupings below need no shuffle.
    per_col = sources.coalesce(1).groupBy(*SOURCE_KEY, "filter_column").agg(
        F.min("database_name").alias("database_name"),
        F.collect_list(F.coalesce("filter_values", empty)).alias("lists"))
    per_col = per_col.withColumn("vals", F.array_sort(F.array_distinct(
        F.aggregate("lists", F.element_at("lists", 1), lambda acc, x: F.array_intersect(acc, x)))))
    entry = F.when(F.col("filter_column").isNotNull(), F.struct("filter_column", "vals"))
    out = per_col.groupBy(*SOURCE_KEY).agg(
        F.min("database_name").alias("database_name"),
        F.map_from_entries(F.coalesce(F.collect_list(entry), F.array())).alias("conditions"))
    out = out.withColumn("conditions", F.coalesce("conditions", F.create_map().cast("map<string,array<string>>")))
    cleaned = clean_cell(F.col("anomaly_class"))
    if rule_classes is not None:
        has_rules = cleaned.isin(*rule_classes) if rule_classes else F.lit(False)
        out = out.withColumn("has_rules", has_rules)
    else:
        # One row per class of the rule sheet: configuration of fixed size.
        classes = rule_table.where("valid").select(F.col("anomaly_class").alias("_rule_class")).distinct()
        out = (out.join(F.broadcast(classes), cleaned == F.col("_rule_class"), "left")
               .withColumn("has_rules", F.col("_rule_class").isNotNull()))
    return out.select(*SOURCE_KEY, "database_name", "conditions",
                      (F.col("product") == STORE_PRODUCT).alias("is_store"), "has_rules")


def source_catalog(spark: SparkSession, data: str) -> DataFrame:
    """The resolved source map, one row per (class, product, table)."""
    lake = as_lake(spark, data)
    return resolve_sources(lake.table("event_sources"), normalize_rules(lake.table("anomaly_rules")))


@dataclass(frozen=True)
class SourceTable:
    """One event table of a class's product, with its row conditions."""

    anomaly_class: str
    product: str
    table: str
    database: str
    conditions: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def condition(self) -> Column:
        """ANDed membership tests; an empty list matches nothing."""
        cond = F.lit(True)
        for col_name, values in sorted(self.conditions.items()):
            cond = cond & (F.col(col_name).isin(*values) if values else F.lit(False))
        return cond


@dataclass
class ClassSources:
    """A class's event products and, if configured, its stored baseline."""

    anomaly_class: str
    products: dict[str, list[SourceTable]]
    store: SourceTable | None


def plan_sources(catalog: DataFrame) -> dict[str, ClassSources]:
    """Collect the resolved source map for planning (configuration, fixed size).
    Class names are compared after cleaning, as rules name them."""
    out: dict[str, ClassSources] = {}
    for r in catalog.orderBy(*SOURCE_KEY).collect():
        cls = r.anomaly_class.replace("\ufeff", "").strip()
        entry = out.setdefault(cls, ClassSources(cls, {}, None))
        st = SourceTable(cls, r.product, r.table_name, r.database_name,
                         {k: tuple(v) for k, v in (r.conditions or {}).items()})
        if r.is_store:
            entry.store = entry.store or st
        else:
            entry.products.setdefault(r.product, []).append(st)
    return out


def load_plan(lake: Lake) -> tuple[list[Rule], dict[str, ClassSources]]:
    """The valid rules and the resolved source map, read once per lake."""
    if "plan" not in lake.memo:
        rules = valid_rules(normalize_rules(lake.table("anomaly_rules")))
        catalog = resolve_sources(lake.table("event_sources"), rule_classes=sorted({r.anomaly_class for r in rules}))
        lake.memo["plan"] = (rules, plan_sources(catalog))
    return lake.memo["plan"]


def baseline_source_select(spark: SparkSession, data: str) -> DataFrame:
    """Where each (class, product)'s detection baseline comes from: the class's
    stored baseline when one is configured, else the product's own tables."""
    named = source_catalog(spark, data).where("has_rules").withColumn("anomaly_class", clean_cell(F.col("anomaly_class")))
    # One row per class of the source map: configuration of fixed size.
    stores = named.where("is_store").groupBy("anomaly_class").agg(F.min("table_name").alias("store"))
    return named.where("not is_store").join(F.broadcast(stores), "anomaly_class", "left").select(
        "anomaly_class", "product", F.coalesce("store", "table_name").alias("baseline_table"),
        F.col("store").isNotNull().alias("from_store")).distinct()


def rule_field_check(spark: SparkSession, data: str) -> DataFrame:
    """Per valid rule and event table of its class: the rule columns (and
    ``timestamp``/``end_time``) the table lacks. Only tables of classes with
    valid rules are inspected, and only their schemas are read."""
    lake = as_lake(spark, data)
    rules, classes = load_plan(lake)
    rows = []
    for rule in rules:
        cs = classes.get(rule.anomaly_class)
        if cs is None:
            continue
        needed = set(rule.fields) | set(rule.req_fields) | {EVENT_TIME, END_TIME}
        for product, tables in sorted(cs.products.items()):
            for t in tables:
                have = set(lake.schema(t.table, t.database).fieldNames()) if lake.exists(t.table, t.database) else set()
                rows.append((rule.rule_code, product, t.table, sorted(needed - have)))
    return spark.createDataFrame(rows, "rule_code string, product string, table_name string, missing array<string>")


def baseline_source_failover(spark: SparkSession, data: str) -> DataFrame:
    """Where each (class, product)'s baseline is read from right now: the
    class's store when it is configured and readable, else the product's own
    events, so detection goes on while the store's database is down.
    ``store_available`` records the probe (schema only, no rows read)."""
    lake = as_lake(spark, data)
    rules, classes = load_plan(lake)
    rows = []
    for cls in sorted({r.anomaly_class for r in rules}):
        cs = classes.get(cls)
        if cs is None:
            continue
        up = cs.store is not None and lake.available(cs.store.table, cs.store.database)
        for product, tables in sorted(cs.products.items()):
            if up:
                rows.append((cls, product, cs.store.table, True, True))
            else:
                rows.extend((cls, product, t.table, False, cs.store is None and None) for t in tables)
    schema = "anomaly_class string, product string, baseline_table string, from_store boolean, store_available boolean"
    return spark.createDataFrame(rows, schema)
