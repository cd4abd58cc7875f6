"""Key encodings and stable ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    return c.cast("string")


def key_array(cols: Sequence[str]) -> Column:
    """A key as an array of text values; nulls stay nulls, and arrays compare null-safely."""
    return F.array(*[as_text(F.col(c)) for c in cols])


def stable_id(*cols: Column) -> Column:
    """Deterministic text id: SHA-256 over the values as JSON, so a null and an
    empty or quoted string never encode alike. Instants are written in UTC, whatever
    the session's time zone, so they stay distinct where clocks are set back."""
    options = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[c.alias(f"v{i}") for i, c in enumerate(cols)]), options), 256)
