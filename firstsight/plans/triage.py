"""Triage of alerts: what exactly is new about a key that the baseline lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.operators.detect import novel_keys
from firstsight.operators.joins import left_join_null_safe
from firstsight.plans.detection import Detection, key_map_expr
from firstsight.plans.schedule import RUN_AS_OF, RUN_ZONE, scheduled_clock
from firstsight.sources.store import checkpointed
from firstsight.sources.tables import EVENT_TIME, Lake

_KEY = ["rule_code", "key"]
_EXPLAINED = "rule_code string, product string, key map<string,string>, new_fields array<string>, known_spellings bigint, timestamp timestamp"


def plain_spelling(key: Column) -> Column:
    """A key without padding (spaces, tabs, line breaks) and in lower case; nulls stay."""
    return F.transform(key, lambda value: F.lower(F.trim(value, F.lit(" \t\r\n"))))


def explained(alerts: DataFrame, known: DataFrame) -> DataFrame:
    """``alerts`` (``rule_code``, ``key``, ``names`` of the key's fields) with
    ``new_fields``, those whose value no known key of the rule holds, and
    ``known_spellings``, the known keys that differ in padding and case only.

    ``known`` has distinct ``(rule_code, key)``. Null is a value and equals only null.
    """
    values = alerts.select(*_KEY, "names", F.posexplode("key").alias("at", "value"))
    held = known.select("rule_code", F.posexplode("key").alias("at", "value"))
    new = novel_keys(values, held, ["rule_code", "at", "value"]).groupBy(*_KEY).agg(
        F.array_sort(F.collect_list(F.get("names", F.col("at")))).alias("new_fields"))
    spelled = known.groupBy("rule_code", plain_spelling(F.col("key")).alias("plain")).agg(F.count(F.lit(1)).alias("known_spellings"))
    out = left_join_null_safe(alerts, new, _KEY).withColumn("plain", plain_spelling(F.col("key")))
    return left_join_null_safe(out, spelled, ["rule_code", "plain"]).drop("plain").withColumns({
        "new_fields": F.coalesce("new_fields", F.array().cast("array<string>")),
        "known_spellings": F.coalesce("known_spellings", F.lit(0).cast("bigint"))})


def alert_explanation(spark: SparkSession, data: str | Lake, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE) -> DataFrame:
    """Why each list alert of a poll was raised: a value never seen before (in
    ``new_fields``), only a new combination of known values (none), or merely another
    spelling of known keys (``known_spellings``)."""
    det = Detection.load(spark, data, scheduled_clock(as_of, zone))
    det.rules = [r for r in det.rules if r.type == "listlike"]
    outs = [spark.createDataFrame([], _EXPLAINED)]
    for cls in sorted({r.anomaly_class for r in det.rules} & det.classes.keys()):
        for product in sorted(det.classes[cls].products):
            if not any(det.runnable(r, product) for r in det.class_rules(cls)):
                continue
            recent, known, rules, empty = det.class_keys(cls, product)
            if empty:
                continue
            # Read three times below, so the month is reduced to its keys once.
            known = checkpointed(known.distinct())
            names = spark.createDataFrame([(r.rule_code, list(r.fields)) for r in rules], "rule_code string, names array<string>")
            # One row per rule: bounded by the rule sheet.
            alerts = checkpointed(novel_keys(recent, known, _KEY).join(F.broadcast(names), "rule_code"))
            outs.append(explained(alerts, known).select(
                "rule_code", F.lit(product).alias("product"), key_map_expr().alias("key"), "new_fields", "known_spellings", EVENT_TIME))
    return reduce(DataFrame.unionByName, outs)
