"""Typed event scans: check a table's columns against its declared schema and
the class's rules before any row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from firstsight.sources.catalog import load_plan
from firstsight.sources.rules import class_columns
from firstsight.sources.tables import END_TIME, EVENT_TIME, Lake


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_COMMON = (("record_id", LongType()), (EVENT_TIME, TimestampType()), (END_TIME, TimestampType()),
           ("ingested_at", TimestampType()))
_S = StringType()

# Declared schemas of the event tables.
EVENT_SCHEMAS = {
    "mail_events": _schema(*_COMMON, ("event_id", _S), ("sender_address", _S), ("recipient_address", _S),
                           ("message_id", _S), ("server_hostname", _S), ("client_hostname", _S),
                           ("device_product", _S), ("subject", _S), ("message_size", LongType())),
    "win_logons": _schema(*_COMMON, ("event_class_id", _S), ("target_user_name", _S), ("device_host", _S),
                          ("logon_type", _S), ("attacker_user_name", _S), ("target_address", _S),
                          ("attacker_address", _S), ("status", _S), ("device_product", _S)),
    "vpn_events": _schema(*_COMMON, ("operation", _S), ("target_user_name", _S), ("attacker_address", _S),
                          ("target_address", _S), ("device_host", _S), ("device_product", _S)),
    "account_actions": _schema(*_COMMON, ("action", _S), ("attacker_user_name", _S), ("target_user_name", _S),
                               ("device_host", _S), ("object_path", _S)),
    "group_actions": _schema(*_COMMON, ("action", _S), ("attacker_user_name", _S), ("target_user_name", _S),
                             ("group_name", _S), ("device_host", _S)),
}
EVENT_SCHEMAS["unix_logons"] = EVENT_SCHEMAS["win_logons"]
EVENT_SCHEMAS["ou_changes"] = EVENT_SCHEMAS["account_actions"]


def checked_scan(lake: Lake, table: str, anomaly_class: str | None = None) -> DataFrame:
    """Read ``table`` with its declared schema. Fails, reading metadata only,
    when a declared column or a column a valid rule of ``anomaly_class`` names
    is missing or has another type."""
    declared = EVENT_SCHEMAS[table]
    actual = {f.name: f.dataType for f in lake.schema(table).fields}
    needed = {f.name: f.dataType for f in declared.fields}
    if anomaly_class is not None:
        rules, _ = load_plan(lake)
        recent, _ = class_columns(rules, anomaly_class)
        for c in recent:
            needed.setdefault(c, StringType())
    problems = [f"{n}: want {t.simpleString()}, have {actual[n].simpleString() if n in actual else 'nothing'}"
                for n, t in needed.items() if actual.get(n) != t]
    if problems:
        raise ValueError(f"table {table} does not match its schema: " + "; ".join(problems))
    return lake.table(table).select(*declared.fieldNames())
