"""Alerts in the tables that their rules name.

The rule sheet names a database and a table for each rule's alerts; rules may share one.
A poll's alerts are written once and then appended to each table, without those that it
already holds, so a poll that is run again adds nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstsight.functions.text import clean_cell
from firstsight.functions.time import local_date
from firstsight.sources.store import checkpointed
from firstsight.sources.tables import EVENT_TIME

log = logging.getLogger(__name__)

DAY = "alert_day"


def alert_destinations(sheet: DataFrame) -> DataFrame:
    """``(rule_code, write_database, write_table)`` of each rule of a sheet, trimmed; an
    empty name is null."""
    def name(column: str):
        cleaned = clean_cell(F.col(column))
        return F.when(cleaned != "", cleaned).alias(column)

    return sheet.select(clean_cell(F.col("rule_code")).alias("rule_code"), name("write_database"), name("write_table"))


def _identifier(name: str) -> str:
    """A name as the catalog takes it: other characters than letters, digits and ``_``
    are written as their code."""
    return re.sub(r"[^A-Za-z0-9_]", lambda c: f"_x{ord(c[0]):x}_", name)


class AlertTables:
    """The alert tables of a rule sheet, as tables of the session's catalog.

    Databases are created when first needed. ``suffix`` is added to their names and
    ``location`` is where new ones keep their tables; by default they are named as in
    the sheet and lie in the session's warehouse."""

    def __init__(self, spark: SparkSession, sheet: DataFrame, suffix: str = "", location: str | None = None):
        self.spark, self.suffix, self.location = spark, suffix, location
        # One row per rule: configuration of fixed size.
        rows = alert_destinations(sheet).collect()
        self.rules = {r.rule_code: (r.write_database, r.write_table) for r in rows if r.write_database and r.write_table}

    def unrouted(self, rule_codes: list[str]) -> list[str]:
        """Those of ``rule_codes`` whose alerts have no table."""
        return sorted(set(rule_codes) - self.rules.keys())

    def name(self, database: str, table: str) -> str:
        return f"`{_identifier(database)}{self.suffix}`.`{_identifier(table)}`"

    def append(self, alerts: DataFrame, since: dt.datetime, until: dt.datetime) -> None:
        """Append alerts (with ``rule_code`` and ``uuid``) to their rules' tables. Stored
        alerts are looked up only among the days from ``since`` to ``until``."""
        lost = self.unrouted([r.rule_code for r in alerts.select("rule_code").distinct().collect()])
        if lost:
            log.warning("alerts of rules %s are not stored: the rules name no table", ", ".join(lost))
        day = local_date(F.col(EVENT_TIME), "UTC")
        alerts = checkpointed(alerts.withColumn(DAY, day).dropDuplicates([DAY, "uuid"]))
        first, last = (t.astimezone(dt.timezone.utc).date() for t in (since, until))
        for target in sorted(set(self.rules.values())):
            codes = [code for code, named in self.rules.items() if named == target]
            new, table = alerts.where(F.col("rule_code").isin(codes)), self.name(*target)
            if self.spark.catalog.tableExists(table):
                stored = self.spark.table(table).where(F.col(DAY).between(F.lit(first), F.lit(last)))
                new = new.join(stored.select(DAY, "uuid"), [DAY, "uuid"], "left_anti").select(*self.spark.table(table).columns)
            else:
                database = table.partition(".")[0]
                where = f" LOCATION '{self.location}/{database.strip('`')}'" if self.location else ""
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
            new.write.mode("append").partitionBy(DAY).saveAsTable(table)

    def read(self) -> DataFrame | None:
        """The rows of all alert tables with the names of their table; None if there is none."""
        parts = [self.spark.table(self.name(*target)).drop(DAY).select(F.lit(target[0]).alias("write_database"), F.lit(target[1]).alias("write_table"), "*")
                 for target in sorted(set(self.rules.values())) if self.spark.catalog.tableExists(self.name(*target))]
        return reduce(DataFrame.unionByName, parts) if parts else None
