"""Table access: a folder of Parquet datasets, or catalog tables.

Jobs never name a path themselves; they ask a ``Lake`` for a table by name.
A Parquet lake maps ``name`` to ``<root>/<name>.parquet`` (a file or a folder of
files); a catalog lake maps ``(database, name)`` to ``spark.table``; any other
source (for example ``spark.read.jdbc``) plugs in as a ``reader`` function.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Columns every event table carries.
EVENT_TIME = "timestamp"
END_TIME = "end_time"
INGEST_TIME = "ingested_at"
RECORD_ID = "record_id"

#: Error conditions of a table that does not exist.
NOT_FOUND = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

log = logging.getLogger(__name__)


class Lake:
    """Reads tables by name; each table is read through one DataFrame per lake."""

    def __init__(self, spark: SparkSession, root: str | None = None, *, catalog: bool = False,
                 reader: Callable[[SparkSession, str | None, str], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.catalog = catalog
        self.reader = reader
        self._cache: dict[str, DataFrame] = {}
        self.memo: dict[str, object] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str, database: str | None = None) -> DataFrame:
        key = f"{database}.{name}" if (self.catalog or self.reader) and database else name
        if key not in self._cache:
            if self.reader is not None:
                self._cache[key] = self.reader(self.spark, database, name)
            elif self.catalog:
                self._cache[key] = self.spark.table(key)
            else:
                self._cache[key] = self.spark.read.parquet(self.path(name))
        return self._cache[key]

    def use(self, name: str, rows: DataFrame) -> Lake:
        """Take ``rows`` as the table ``name`` from now on."""
        self._cache[name] = rows
        self.memo.clear()
        return self

    def schema(self, name: str, database: str | None = None) -> StructType:
        """The table's schema, from metadata only."""
        return self.table(name, database).schema

    def exists(self, name: str, database: str | None = None) -> bool:
        """Whether there is such a table. A source that fails in another way (no
        permission, no connection) raises, as it may well hold the table."""
        try:
            self.schema(name, database)
            return True
        except AnalysisException as e:
            if e.getCondition() in NOT_FOUND:
                return False
            raise

    def available(self, name: str, database: str | None = None) -> bool:
        """Whether the table can be read now; a failing source is logged."""
        try:
            return self.exists(name, database)
        except Exception as e:
            log.warning("table %s cannot be read: %s", name, str(e).partition("\n")[0])
            return False


def as_lake(spark: SparkSession, data: str | Lake) -> Lake:
    return data if isinstance(data, Lake) else Lake(spark, data)
