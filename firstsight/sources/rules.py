"""The rule sheet: loading, normalization and validation.

A rule names a class of events, the key whose novelty is tested (``fields``),
the subject of the alert (``target_field``), the key and context columns read
for it (``req_fields``) and a detector (``listlike`` or ``aggregate``). Invalid
rules are kept with a reason and never reach a baseline or detection job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstsight.functions.text import DETECTOR_TYPES, canonical_field, clean_cell, detector_type, field_list
from firstsight.sources.tables import as_lake

RULE_SHEET_COLUMNS = (
    "anomaly_class", "rule_code", "name", "desc", "type", "fields",
    "target_field", "req_fields", "write_database", "write_table", "threshold",
)

RULE_TABLE_COLUMNS = (
    "rule_code", "anomaly_class", "name", "type", "fields", "target_field",
    "req_fields", "threshold", "valid", "reason",
)


def read_rule_sheet(spark: SparkSession, path: str, encoding: str = "utf-8", delimiter: str = ";") -> DataFrame:
    """Read a ``;``-separated rule sheet with a header. Columns are taken by
    position, so the second column is the rule code whatever its header says;
    a missing threshold column reads as null, and so does an empty cell.

    A quoted cell may hold delimiters, line breaks and, doubled, quotes."""
    raw = spark.read.csv(path, sep=delimiter, header=True, encoding=encoding, inferSchema=False, multiLine=True, quote='"', escape='"')
    names = list(RULE_SHEET_COLUMNS[: len(raw.columns)])
    out = raw.toDF(*names)
    out = out.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in names])
    for c in RULE_SHEET_COLUMNS[len(names):]:
        out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def write_rule_sheet(sheet: DataFrame, path: str, delimiter: str = ";") -> None:
    """Write rules as a sheet that ``read_rule_sheet`` reads back unchanged, apart from
    empty cells, which read as null."""
    sheet.select(*RULE_SHEET_COLUMNS).coalesce(1).write.csv(
        path, sep=delimiter, header=True, quoteAll=True, quote='"', escape='"', nullValue="", emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def normalize_rules(raw: DataFrame) -> DataFrame:
    """One row per sheet row, cells cleaned, lists split and aliased, detector
    names resolved, and each rule validated against its class."""
    threshold = clean_cell(F.col("threshold"))
    # The rule sheet is configuration of fixed size: one partition satisfies the
    # per-class window below without a shuffle.
    rules = raw.coalesce(1).select(
        clean_cell(F.col("rule_code")).alias("rule_code"),
        clean_cell(F.col("anomaly_class")).alias("anomaly_class"),
        clean_cell(F.col("name")).alias("name"),
        detector_type(F.col("type")).alias("type"),
        field_list(F.col("fields")).alias("fields"),
        canonical_field(clean_cell(F.col("target_field"))).alias("target_field"),
        field_list(F.col("req_fields")).alias("req_fields"),
        F.when(threshold.rlike(r"^[+-]?[0-9]+$"), threshold.try_cast("bigint")).alias("threshold"),
    )
    class_req = F.array_distinct(F.flatten(F.collect_list("req_fields").over(Window.partitionBy("anomaly_class"))))
    reason = (
        F.when(F.coalesce(F.col("anomaly_class"), F.lit("")) == "", F.lit("blank_class"))
        .when(~F.coalesce(F.col("type").isin(*DETECTOR_TYPES), F.lit(False)), F.lit("unknown_type"))
        .when((F.col("type") == "aggregate") & F.col("threshold").isNull(), F.lit("missing_threshold"))
        .when(~F.coalesce(F.array_contains("fields", F.col("target_field")), F.lit(False)), F.lit("target_not_in_fields"))
        .when(F.size(F.array_except("fields", class_req)) > 0, F.lit("field_not_requested"))
    )
    return rules.withColumn("reason", reason).select(
        *RULE_TABLE_COLUMNS[:-2], F.col("reason").isNull().alias("valid"), "reason"
    )


def rule_table_load(spark: SparkSession, data: str) -> DataFrame:
    """The loaded and validated rule table, invalid rules set aside with a reason."""
    return normalize_rules(as_lake(spark, data).table("anomaly_rules"))


def class_read_columns(spark: SparkSession, data: str) -> DataFrame:
    """Per class with valid rules: the columns one shared read must supply.
    Recent reads need every rule's ``req_fields``; baseline reads only ``fields``."""
    valid = normalize_rules(as_lake(spark, data).table("anomaly_rules")).where("valid")
    return valid.groupBy("anomaly_class").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("req_fields")))).alias("recent_columns"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("fields")))).alias("baseline_columns"),
    )


@dataclass(frozen=True)
class Rule:
    """A valid rule, as the Spark driver plans with it."""

    rule_code: str
    anomaly_class: str
    name: str
    type: str
    fields: tuple[str, ...]
    target_field: str
    req_fields: tuple[str, ...]
    threshold: int | None


def valid_rules(rule_table: DataFrame) -> list[Rule]:
    """Collect the valid rules for planning. The rule sheet is configuration of
    fixed size, not event data."""
    rows = rule_table.where("valid").orderBy("rule_code").collect()
    return [
        Rule(r.rule_code, r.anomaly_class, r.name, r.type, tuple(r.fields), r.target_field,
             tuple(r.req_fields), r.threshold)
        for r in rows
    ]


def class_columns(rules: list[Rule], anomaly_class: str) -> tuple[list[str], list[str]]:
    """(recent columns, baseline columns) of a class, in first-seen order. A key
    column that only an invalid rule requested is read too."""
    recent: list[str] = []
    baseline: list[str] = []
    for r in rules:
        if r.anomaly_class != anomaly_class:
            continue
        for f in r.req_fields:
            if f not in recent:
                recent.append(f)
        for f in r.fields:
            if f not in baseline:
                baseline.append(f)
    recent += [f for f in baseline if f not in recent]
    return recent, baseline
