"""Rule-sheet text normalization as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short field names accepted in rule sheets and the event columns they stand for.
FIELD_ALIASES = {
    "duser": "target_user_name",
    "dhost": "device_host",
    "suser": "attacker_user_name",
    "daddr": "target_address",
    "saddr": "attacker_address",
    "logon_type": "logon_type",
}

# Detector names: the Russian word for "list-based" is a synonym of listlike.
TYPE_SYNONYMS = {"списочная": "listlike"}
DETECTOR_TYPES = ("listlike", "aggregate")

# Leading byte-order marks and white space, and trailing white space.
_PAD = r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


def clean_cell(c: Column) -> Column:
    """Trim white space and a byte-order mark from a text cell."""
    return F.regexp_replace(c, _PAD, "")


def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in FIELD_ALIASES.items() for x in kv])


def canonical_field(c: Column) -> Column:
    """Resolve a field alias; other names pass through unchanged."""
    return F.coalesce(F.try_element_at(_alias_map(), c), c)


def field_list(c: Column) -> Column:
    """Split a comma list, trim items, drop empty ones, keep order, resolve aliases."""
    items = F.transform(F.split(F.coalesce(c, F.lit("")), ","), clean_cell)
    items = F.filter(items, lambda x: x != "")
    return F.transform(items, canonical_field)


def detector_type(c: Column) -> Column:
    t = F.lower(clean_cell(c))
    for word, canon in TYPE_SYNONYMS.items():
        t = F.when(t == word, F.lit(canon)).otherwise(t)
    return t
