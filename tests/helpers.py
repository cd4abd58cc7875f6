"""Small hand-built tables for the tests.

All names, addresses and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

UTC = dt.timezone.utc
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf(scale: str) -> str:
    """The folder of one scale of the test tables."""
    return os.path.join(DATA_ROOT, f"sf{scale}")


MAIL_SCHEMA = (
    "record_id bigint, timestamp timestamp, end_time timestamp, ingested_at timestamp, event_id string, "
    "sender_address string, recipient_address string, message_id string, server_hostname string, "
    "client_hostname string, device_product string, subject string, message_size bigint"
)
RULES_SCHEMA = (
    "anomaly_class string, rule_code string, name string, desc string, type string, fields string, "
    "target_field string, req_fields string, write_database string, write_table string, threshold string"
)
SOURCES_SCHEMA = (
    "anomaly_class string, product string, database_name string, table_name string, "
    "filter_column string, filter_values array<string>"
)
CURSORS_SCHEMA = "anomaly_class string, product string, table_name string, last_occurrence timestamp"
MAIL_REQ = "sender_address, server_hostname, recipient_address, message_id, client_hostname, event_id, device_product"


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def write_table(spark, root: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))


def mail_row(rid, ts, sender, recipient, event_id="SEND", end=None, message=None, ingested=None,
             product="MailRelay 7", server="relay-1", client="client-1"):
    ts_v = t(ts) if ts else None
    return (rid, ts_v, t(end) if end else ts_v, t(ingested) if ingested else (ts_v or t("2024-01-01 00:00:00")),
            event_id, sender, recipient, message or f"m{rid}", server, client, product, "subject", 100)


# The edge cases of the mail rule's first run: as_of 2024-03-31 10:00 UTC.
EDGE_ROWS = [
    mail_row(1, "2024-03-10 12:00:00", "alice", "bob", message="b01"),
    mail_row(2, "2024-02-29 10:00:00", "alice", "dave", message="b02"),
    mail_row(3, "2024-02-29 09:59:59", "alice", "erin", message="b03"),
    mail_row(4, "2024-03-31 00:00:00", "alice", "frank", message="b04"),
    mail_row(5, "2024-03-31 05:00:00", "alice", "grace", message="b05"),
    mail_row(6, "2024-03-10 12:00:00", "alice", None, message="b06"),
    mail_row(11, "2024-03-31 09:55:00", "alice", "bob", message="r01"),
    mail_row(12, "2024-03-31 09:56:00", "alice", "carol", message="r02"),
    mail_row(13, "2024-03-31 09:56:00", "alice", "carol", message="r03"),
    mail_row(14, "2024-03-31 09:57:00", "alice", "dave", message="r04"),
    mail_row(15, "2024-03-31 09:57:00", "alice", "erin", message="r05"),
    mail_row(16, "2024-03-31 09:57:00", "alice", "frank", message="r06"),
    mail_row(17, "2024-03-31 09:58:00", "alice", "grace", message="r07"),
    mail_row(18, "2024-03-31 09:58:00", "alice", None, message="r08"),
    mail_row(19, "2024-03-31 09:58:00", "bob", None, message="r09"),
    mail_row(20, "2024-03-31 09:59:00", None, "bob", message="r10"),
    mail_row(21, "2024-03-31 09:59:00", "alice", "heidi", event_id="FAIL", message="r11"),
    mail_row(22, "2024-03-31 09:59:00", "alice", "ivan", end="2024-03-30 10:00:00", message="r12"),
    mail_row(23, "2024-03-31 10:00:00", "bob", "alice", event_id="RECEIVED", message="r13"),
]
EDGE_ALERT_MESSAGES = {"r02", "r05", "r07", "r09", "r13"}


def rules_rows(with_store: bool = False):
    return [
        ("\ufeffEmail Traffic", "EM1", "Unusual recipient", "made-up rule", "Списочная",
         "sender_address, recipient_address", "sender_address", MAIL_REQ, "db", "t", None),
        ("Email Traffic", "EM2", "Mail burst", "made-up rule", " aggregate ", "sender_address",
         " sender_address", "sender_address, message_id", "db", "t", " 1 "),
    ]


def sources_rows(with_store: bool = False):
    rows = [("Email Traffic", "MailRelay", "events_db", "mail_events", "event_id", ["RECEIVED", "SEND"])]
    if with_store:
        rows.append(("Email Traffic", "Universal", "baseline_db", "mail_baseline", None, None))
    return rows


def build_mail_lake(spark, root: str, mail_rows, cursors=(), with_store: bool = False, store_rows=None):
    """A small lake for the mail rule; with ``with_store`` the source map names a
    stored baseline, written only when ``store_rows`` is given."""
    write_table(spark, root, "mail_events", mail_rows, MAIL_SCHEMA)
    write_table(spark, root, "anomaly_rules", rules_rows(), RULES_SCHEMA)
    write_table(spark, root, "event_sources", sources_rows(with_store), SOURCES_SCHEMA)
    write_table(spark, root, "poll_cursors", list(cursors), CURSORS_SCHEMA)
    if with_store and store_rows is not None:
        write_table(spark, root, "mail_baseline", list(store_rows),
                    "sender_address string, server_hostname string, recipient_address string, message_id string, "
                    "client_hostname string, event_id string, device_product string, timestamp timestamp, uuid string")
    return root
