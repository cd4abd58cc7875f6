"""Per-table row conditions of the source map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstsight.functions.text import FIELD_ALIASES


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (a typed literal, never pasted text)."""
    return df.where(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; an empty list matches nothing."""
    return df.where(F.col(column).isin(*values) if values else F.lit(False))


def alias_fields(df: DataFrame) -> DataFrame:
    """Rename short-named event columns (``duser``, ``dhost``, ...) to the canonical
    names rules use; columns already canonical are left alone."""
    renames = {short: full for short, full in FIELD_ALIASES.items()
               if short != full and short in df.columns and full not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df
