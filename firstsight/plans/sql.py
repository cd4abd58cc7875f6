"""DuckDB SQL stating what several jobs return, over the same tables.

The tests run each statement against the Parquet tables (registered as views
under their names) and compare it with the Spark job. Times are instants; the
constants below spell out the configured run's bounds in UTC.
"""

# Configured run: as_of 2026-03-31 23:30 Europe/Moscow = 20:30 UTC; baseline month
# [2026-02-28 20:30, 2026-03-30 21:00] UTC; saved mail cursor 2026-03-31 08:00:00.123 UTC.
_AS_OF = "TIMESTAMPTZ '2026-03-31 20:30:00+00'"
_BASE = "\"timestamp\" BETWEEN TIMESTAMPTZ '2026-02-28 20:30:00+00' AND TIMESTAMPTZ '2026-03-30 21:00:00+00'"
_CURSOR = "TIMESTAMPTZ '2026-03-31 08:00:00.123+00'"
_FRESH = "end_time > TIMESTAMPTZ '2026-03-30 20:30:00+00'"
_MAIL = "event_id IN ('RECEIVED', 'SEND') AND device_product = 'MailRelay 7'"
_RECENT = f"{_MAIL} AND \"timestamp\" BETWEEN {_CURSOR} AND {_AS_OF} AND {_FRESH}"
_CTX_ORDER = ("\"timestamp\", client_hostname NULLS LAST, device_product NULLS LAST, event_id NULLS LAST, "
              "message_id NULLS LAST, server_hostname NULLS LAST")
_COLS = ("sender_address, recipient_address, server_hostname, message_id, client_hostname, event_id, "
         "device_product, \"timestamp\"")

MAIL_RESUME_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM mail_events WHERE {_RECENT} AND sender_address IS NOT NULL),
k AS (SELECT DISTINCT sender_address, recipient_address FROM mail_baseline WHERE {_BASE} AND "timestamp" < {_CURSOR})
SELECT {_COLS}, 'Unusual recipient' AS anomaly FROM r
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.sender_address IS NOT DISTINCT FROM r.sender_address
                  AND k.recipient_address IS NOT DISTINCT FROM r.recipient_address)
QUALIFY row_number() OVER (PARTITION BY sender_address, recipient_address ORDER BY {_CTX_ORDER}) = 1
"""

MAIL_RAW_BASELINE_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM mail_events WHERE {_RECENT} AND sender_address IS NOT NULL),
k AS (SELECT DISTINCT sender_address, recipient_address FROM mail_events
      WHERE {_MAIL} AND {_BASE} AND "timestamp" < {_CURSOR})
SELECT {_COLS}, 'Unusual recipient' AS anomaly FROM r
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.sender_address IS NOT DISTINCT FROM r.sender_address
                  AND k.recipient_address IS NOT DISTINCT FROM r.recipient_address)
QUALIFY row_number() OVER (PARTITION BY sender_address, recipient_address ORDER BY {_CTX_ORDER}) = 1
"""

MAIL_FIRST_RUN_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM mail_events WHERE {_MAIL} AND "timestamp" BETWEEN {_AS_OF} - INTERVAL 5 MINUTE AND {_AS_OF}
           AND {_FRESH} AND sender_address IS NOT NULL),
k AS (SELECT DISTINCT sender_address, recipient_address FROM mail_baseline WHERE {_BASE})
SELECT {_COLS}, 'Unusual recipient' AS anomaly FROM r
WHERE EXISTS (SELECT 1 FROM k) AND NOT EXISTS (SELECT 1 FROM k WHERE k.sender_address IS NOT DISTINCT FROM r.sender_address
                  AND k.recipient_address IS NOT DISTINCT FROM r.recipient_address)
QUALIFY row_number() OVER (PARTITION BY sender_address, recipient_address ORDER BY {_CTX_ORDER}) = 1
"""

MAIL_NOVEL_PAIRS_SQL = f"""
SELECT DISTINCT sender_address, recipient_address FROM mail_events WHERE {_RECENT}
EXCEPT
SELECT sender_address, recipient_address FROM mail_events WHERE {_MAIL} AND {_BASE} AND "timestamp" < {_CURSOR}
"""

MAIL_PAIR_ROLLUP_SQL = f"""
SELECT sender_address, recipient_address, min("timestamp") AS first_occurrence, max("timestamp") AS last_occurrence
FROM mail_events WHERE {_MAIL} AND {_BASE} GROUP BY ALL
"""

BASELINE_WINDOW_MAIL_SQL = f"SELECT * FROM mail_events WHERE {_BASE}"
RECENT_WINDOW_MAIL_SQL = f"SELECT * FROM mail_events WHERE \"timestamp\" BETWEEN {_AS_OF} - INTERVAL 5 MINUTE AND {_AS_OF}"
RESUME_WINDOW_MAIL_SQL = f"SELECT * FROM mail_events WHERE \"timestamp\" BETWEEN {_CURSOR} AND {_AS_OF}"
FRESH_RESUME_MAIL_SQL = f"SELECT * FROM mail_events WHERE \"timestamp\" BETWEEN {_CURSOR} AND {_AS_OF} AND {_FRESH}"
UNIX_USER_AUTH_SQL = "SELECT * FROM unix_logons WHERE event_class_id = 'USER_AUTH'"
VPN_ACCESS_SQL = "SELECT * FROM vpn_events WHERE operation IN ('Access granted', 'Access denied')"

ACCOUNT_ROLLUP_UNION_SQL = f"""
SELECT attacker_user_name, target_user_name, min("timestamp") AS first_occurrence, max("timestamp") AS last_occurrence
FROM account_actions WHERE {_BASE} GROUP BY ALL
UNION ALL
SELECT attacker_user_name, target_user_name, min("timestamp"), max("timestamp") FROM ou_changes WHERE {_BASE} GROUP BY ALL
"""

NEWEST_RECENT_MAIL_SQL = f"""
SELECT max("timestamp") AS last_occurrence FROM mail_events WHERE {_RECENT} HAVING max("timestamp") IS NOT NULL
"""

STORED_PAIR_ROLLUP_SQL = f"""
SELECT sender_address, recipient_address, min("timestamp") AS first_occurrence, max("timestamp") AS last_occurrence
FROM mail_baseline WHERE {_BASE} GROUP BY ALL
"""

STORE_COMPACT_SQL = """
SELECT sender_address, recipient_address, server_hostname, message_id, client_hostname, event_id, device_product,
       min("timestamp") AS first_occurrence, max("timestamp") AS last_stored, count(*) AS copies, min(uuid) AS uuid
FROM mail_baseline GROUP BY ALL
"""

STORE_DRIFT_SQL = f"""
WITH raw AS (SELECT DISTINCT sender_address, recipient_address FROM mail_events WHERE {_MAIL} AND {_BASE}),
st AS (SELECT DISTINCT sender_address, recipient_address FROM mail_baseline WHERE {_BASE})
(SELECT *, 'raw_only' AS side FROM raw EXCEPT SELECT *, 'raw_only' FROM st)
UNION ALL
(SELECT *, 'store_only' AS side FROM st EXCEPT SELECT *, 'store_only' FROM raw)
"""

MAIL_PAIR_HISTORY_SQL = f"""
SELECT sender_address, recipient_address, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS events, count(DISTINCT record_id) AS records
FROM mail_events WHERE {_MAIL} AND "timestamp" IS NOT NULL GROUP BY ALL
"""

MAIL_BURST_SQL = f"""
WITH r AS (SELECT sender_address, count(*) AS recent_count, min("timestamp") AS "timestamp" FROM mail_events
           WHERE {_RECENT} AND sender_address IS NOT NULL GROUP BY ALL HAVING count(*) > 25),
b AS (SELECT sender_address, count(*) AS n FROM mail_baseline WHERE {_BASE} AND "timestamp" < {_CURSOR} GROUP BY ALL)
SELECT r.sender_address, r.recent_count, coalesce(b.n, 0) AS baseline_count, r."timestamp", 'Mail burst' AS anomaly
FROM r LEFT JOIN b USING (sender_address)
"""

FLAGGED_SENDER_ACTIVITY_SQL = f"""
WITH a AS ({MAIL_RESUME_ALERTS_SQL})
SELECT r.sender_address, a.recipient_address AS flagged_recipient, r.record_id, r.recipient_address, r.server_hostname,
       r.message_id, r.client_hostname, r.event_id, r.device_product, r."timestamp"
FROM a JOIN (SELECT * FROM mail_events WHERE {_RECENT}) AS r ON r.sender_address = a.sender_address
"""

ORACLE_SQL = {
    "mail_detect_resume": MAIL_RESUME_ALERTS_SQL,
    "mail_detect_raw_baseline": MAIL_RAW_BASELINE_ALERTS_SQL,
    "mail_detect_first_run": MAIL_FIRST_RUN_ALERTS_SQL,
    "alerts_by_target": MAIL_RESUME_ALERTS_SQL,
    "mail_detect_stream": MAIL_RESUME_ALERTS_SQL,
    "mail_novelty_approx": MAIL_RESUME_ALERTS_SQL,
    "mail_novel_pairs": MAIL_NOVEL_PAIRS_SQL,
    "mail_occurrence_rollup": MAIL_PAIR_ROLLUP_SQL,
    "rollup_newest_first": MAIL_PAIR_ROLLUP_SQL,
    "baseline_window_mail": BASELINE_WINDOW_MAIL_SQL,
    "recent_window_mail": RECENT_WINDOW_MAIL_SQL,
    "resume_window_mail": RESUME_WINDOW_MAIL_SQL,
    "freshness_guard_mail": FRESH_RESUME_MAIL_SQL,
    "filter_equals_unix": UNIX_USER_AUTH_SQL,
    "filter_in_vpn": VPN_ACCESS_SQL,
    "account_rollup_union": ACCOUNT_ROLLUP_UNION_SQL,
    "latest_occurrence": NEWEST_RECENT_MAIL_SQL,
    "stored_baseline_rekey": STORED_PAIR_ROLLUP_SQL,
    "baseline_store_compact": STORE_COMPACT_SQL,
    "baseline_store_drift": STORE_DRIFT_SQL,
    "mail_pair_history": MAIL_PAIR_HISTORY_SQL,
    "mail_burst_detect": MAIL_BURST_SQL,
    "flagged_sender_activity": FLAGGED_SENDER_ACTIVITY_SQL,
}


def _first_seen_sql(recent: str, known: str, key: list[str], target: str, context: list[str], name: str,
                    columns: list[str]) -> str:
    """Statement of a list rule over prepared recent and known row sets."""
    same = " AND ".join(f"k.{c} IS NOT DISTINCT FROM r.{c}" for c in key)
    order = ", ".join(['"timestamp"'] + [f"{c} NULLS LAST" for c in sorted(context)])
    return f"""
WITH r AS ({recent}), k AS ({known})
SELECT {", ".join(columns)}, '{name}' AS anomaly FROM r
WHERE {target} IS NOT NULL AND EXISTS (SELECT 1 FROM k)
  AND NOT EXISTS (SELECT 1 FROM k WHERE {same})
QUALIFY row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY {order}) = 1
"""


_WIN_START = "TIMESTAMPTZ '2026-03-31 12:00:00+00'"
_FIRST_RUN = f"{_AS_OF} - INTERVAL 5 MINUTE"
_LOGON_RECENT = f"""
SELECT 'Windows' AS product, * FROM win_logons WHERE "timestamp" BETWEEN {_WIN_START} AND {_AS_OF} AND {_FRESH}
UNION ALL BY NAME
SELECT 'Unix' AS product, * FROM unix_logons
WHERE event_class_id = 'USER_AUTH' AND "timestamp" BETWEEN {_FIRST_RUN} AND {_AS_OF} AND {_FRESH}"""
_LOGON_KNOWN = f"""
SELECT 'Windows' AS product, * FROM win_logons WHERE {_BASE} AND "timestamp" < {_WIN_START}
UNION ALL BY NAME
SELECT 'Unix' AS product, * FROM unix_logons WHERE event_class_id = 'USER_AUTH' AND {_BASE}
  AND "timestamp" < {_FIRST_RUN}"""
_LOGON_COLS = ["product", "target_user_name", "device_host", "logon_type", "attacker_address", "event_class_id",
               '"timestamp"']

LOGON_NEW_HOST_SQL = _first_seen_sql(
    _LOGON_RECENT, _LOGON_KNOWN, ["product", "target_user_name", "device_host"], "target_user_name",
    ["logon_type", "attacker_address", "event_class_id"], "Logon to new host", _LOGON_COLS)
LOGON_NEW_TYPE_SQL = _first_seen_sql(
    _LOGON_RECENT, _LOGON_KNOWN, ["product", "target_user_name", "device_host", "logon_type"], "target_user_name",
    ["attacker_address", "event_class_id"], "New logon type on host", _LOGON_COLS)

LOGON_STORM_SQL = f"""
WITH r AS ({_LOGON_RECENT}), k AS ({_LOGON_KNOWN}),
c AS (SELECT product, target_user_name, count(*) AS recent_count, min("timestamp") AS "timestamp" FROM r
      WHERE target_user_name IS NOT NULL GROUP BY ALL HAVING count(*) > 40),
b AS (SELECT product, target_user_name, count(*) AS n FROM k GROUP BY ALL)
SELECT c.product, c.target_user_name, c.recent_count, coalesce(b.n, 0) AS baseline_count, c."timestamp",
       'Logon storm' AS anomaly
FROM c LEFT JOIN b ON b.product = c.product AND b.target_user_name = c.target_user_name
"""

_VPN_START = "TIMESTAMPTZ '2026-03-28 00:00:00+00'"
_VPN = "operation IN ('Access granted', 'Access denied')"
VPN_NEW_ADDRESS_SQL = _first_seen_sql(
    f'SELECT * FROM vpn_events WHERE {_VPN} AND "timestamp" BETWEEN {_VPN_START} AND {_AS_OF} AND {_FRESH}',
    f'SELECT * FROM vpn_events WHERE {_VPN} AND {_BASE} AND "timestamp" < {_VPN_START}',
    ["target_user_name", "attacker_address"], "target_user_name", ["target_address", "device_host", "operation"],
    "VPN from new address",
    ["target_user_name", "attacker_address", "target_address", "device_host", "operation", '"timestamp"'])

_ACC_START = "TIMESTAMPTZ '2026-03-31 02:00:00+00'"
ACCOUNT_NEW_TARGET_SQL = _first_seen_sql(
    f"""SELECT * FROM account_actions WHERE "timestamp" BETWEEN {_ACC_START} AND {_AS_OF} AND {_FRESH}
        UNION ALL SELECT * FROM ou_changes WHERE "timestamp" BETWEEN {_FIRST_RUN} AND {_AS_OF} AND {_FRESH}""",
    f"""SELECT * FROM account_actions WHERE {_BASE} AND "timestamp" < {_ACC_START}
        UNION ALL SELECT * FROM ou_changes WHERE {_BASE} AND "timestamp" < {_FIRST_RUN}""",
    ["attacker_user_name", "target_user_name"], "attacker_user_name", ["action", "device_host"],
    "Admin acts on new account", ["attacker_user_name", "target_user_name", "action", "device_host", '"timestamp"'])

_GRP_START = "TIMESTAMPTZ '2026-03-31 00:00:00+00'"
_GRP = "action IN ('member_added', 'member_removed', 'group_changed')"
GROUP_NEW_GROUP_SQL = _first_seen_sql(
    f'SELECT * FROM group_actions WHERE {_GRP} AND "timestamp" BETWEEN {_GRP_START} AND {_AS_OF} AND {_FRESH}',
    f'SELECT * FROM group_actions WHERE {_GRP} AND {_BASE} AND "timestamp" < {_GRP_START}',
    ["attacker_user_name", "group_name"], "attacker_user_name", ["target_user_name", "action", "device_host"],
    "New group for administrator",
    ["attacker_user_name", "group_name", "target_user_name", "action", "device_host", '"timestamp"'])

MAIL_NEW_SERVER_SQL = _first_seen_sql(
    f"SELECT * FROM mail_events WHERE {_RECENT}",
    f'SELECT * FROM mail_baseline WHERE {_BASE} AND "timestamp" < {_CURSOR}',
    ["sender_address", "server_hostname"], "sender_address",
    ["recipient_address", "message_id", "client_hostname", "event_id", "device_product"],
    "New relay server for sender", _COLS.split(", "))

MAIL_QUARANTINE_SQL = f"""
SELECT record_id, ingested_at, CASE
  WHEN "timestamp" IS NULL THEN 'no_timestamp'
  WHEN event_id IS NULL OR event_id NOT IN ('RECEIVED', 'SEND') THEN 'event_kind'
  WHEN device_product IS NULL OR device_product <> 'MailRelay 7' THEN 'product'
  WHEN "timestamp" < {_CURSOR} OR "timestamp" > {_AS_OF} THEN 'outside_window'
  WHEN end_time IS NULL OR NOT ({_FRESH}) THEN 'stale'
  WHEN sender_address IS NULL THEN 'no_sender' END AS reason
FROM mail_events
"""

SENDER_FANOUT_SQL = f"""
WITH a AS ({MAIL_RESUME_ALERTS_SQL}),
r AS (SELECT sender_address, count(*) AS recent_recipients FROM
      (SELECT DISTINCT sender_address, recipient_address FROM mail_events WHERE {_RECENT}) GROUP BY ALL)
SELECT a.sender_address, count(*) AS novel_recipients, any_value(r.recent_recipients) AS recent_recipients
FROM a JOIN r ON r.sender_address = a.sender_address GROUP BY a.sender_address
"""

DORMANT_PAIR_SQL = f"""
WITH a AS ({MAIL_RAW_BASELINE_ALERTS_SQL}),
h AS (SELECT sender_address, recipient_address, max("timestamp") AS last_seen_before FROM mail_events
      WHERE {_MAIL} AND "timestamp" < TIMESTAMPTZ '2026-02-28 20:30:00+00' GROUP BY ALL)
SELECT a.sender_address, a.recipient_address, a."timestamp", h.last_seen_before FROM a JOIN h
  ON h.sender_address IS NOT DISTINCT FROM a.sender_address AND h.recipient_address IS NOT DISTINCT FROM a.recipient_address
"""

_DAYS = """SELECT d::DATE AS day,
  timezone('Europe/Moscow', d::TIMESTAMP) AS m,
  timezone('Europe/Moscow', d::TIMESTAMP - INTERVAL 1 MONTH) AS known_from
FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-31', INTERVAL 1 DAY) AS g(d)"""

MAIL_DAILY_FIRSTS_SQL = f"""
WITH days AS ({_DAYS}),
e AS (SELECT * FROM mail_events WHERE {_MAIL} AND "timestamp" IS NOT NULL),
r AS (SELECT days.day, e.* FROM days JOIN e ON e."timestamp" >= days.m AND e."timestamp" < days.m + INTERVAL 1 DAY
      WHERE e.sender_address IS NOT NULL)
SELECT day, {_COLS}, 'Unusual recipient' AS anomaly FROM r
WHERE NOT EXISTS (SELECT 1 FROM e, days d2 WHERE d2.day = r.day AND e."timestamp" >= d2.known_from
                  AND e."timestamp" < d2.m AND e.sender_address IS NOT DISTINCT FROM r.sender_address
                  AND e.recipient_address IS NOT DISTINCT FROM r.recipient_address)
QUALIFY row_number() OVER (PARTITION BY day, sender_address, recipient_address ORDER BY {_CTX_ORDER}) = 1
"""

RULE_ALERT_VOLUME_SQL = f"""
WITH a AS ({MAIL_DAILY_FIRSTS_SQL}), days AS ({_DAYS})
SELECT days.day, count(a.day) AS alerts, count(DISTINCT a.sender_address) AS senders
FROM days LEFT JOIN a ON a.day = days.day GROUP BY days.day
"""

ORACLE_SQL.update({
    "logon_new_host_detect": LOGON_NEW_HOST_SQL,
    "logon_new_type_detect": LOGON_NEW_TYPE_SQL,
    "logon_storm_detect": LOGON_STORM_SQL,
    "vpn_new_address_detect": VPN_NEW_ADDRESS_SQL,
    "vpn_detect_stream": VPN_NEW_ADDRESS_SQL,
    "account_new_target_detect": ACCOUNT_NEW_TARGET_SQL,
    "group_new_group_detect": GROUP_NEW_GROUP_SQL,
    "mail_new_server_detect": MAIL_NEW_SERVER_SQL,
    "mail_event_quarantine": MAIL_QUARANTINE_SQL,
    "sender_novel_fanout": SENDER_FANOUT_SQL,
    "dormant_pair_return": DORMANT_PAIR_SQL,
    "mail_daily_firsts_backfill": MAIL_DAILY_FIRSTS_SQL,
    "rule_alert_volume_daily": RULE_ALERT_VOLUME_SQL,
})

# The daily snapshot without its id column (ids are hashes; the tests check they are unique).
MAIL_SNAPSHOT_SQL = f"""
SELECT sender_address, recipient_address, server_hostname, message_id, client_hostname, event_id, device_product,
       min("timestamp") AS first_occurrence, max("timestamp") AS last_occurrence, 'Email Traffic' AS anomaly_class,
       'MailRelay' AS product, DATE '2026-03-31' AS snapshot_date
FROM mail_events WHERE {_MAIL} AND {_BASE} GROUP BY ALL
"""

ALERT_EVIDENCE_SQL = f"""
WITH a AS ({MAIL_RESUME_ALERTS_SQL}),
r AS (SELECT * FROM mail_events WHERE {_RECENT})
SELECT r.sender_address, r.recipient_address, a."timestamp" AS alert_time, r.record_id, r.ingested_at,
       r.server_hostname, r.message_id, r.client_hostname, r.event_id, r.device_product, r."timestamp"
FROM a JOIN r ON r.sender_address IS NOT DISTINCT FROM a.sender_address
             AND r.recipient_address IS NOT DISTINCT FROM a.recipient_address
"""
ORACLE_SQL["alert_evidence"] = ALERT_EVIDENCE_SQL

ANOMALY_REPORT_SQL = f"""
SELECT * FROM ({MAIL_RESUME_ALERTS_SQL})
ORDER BY "timestamp" DESC, sender_address, recipient_address NULLS LAST LIMIT 20
"""

EVENT_SCAN_MAIL_SQL = "SELECT * FROM mail_events"

HIGH_WATER_MARKS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count, max("timestamp") AS max_timestamp,
        max(ingested_at) AS max_ingested_at, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamps
        FROM {t}"""
    for t in ("mail_events", "win_logons", "unix_logons", "vpn_events", "account_actions", "ou_changes",
              "group_actions"))

# EM1 at 2026-02-01 15:00 Moscow (12:00 UTC) with the raw baseline: its month holds no events.
EMPTY_BASELINE_GUARD_SQL = f"""
WITH r AS (SELECT * FROM mail_events WHERE {_MAIL} AND "timestamp" BETWEEN TIMESTAMPTZ '2026-02-01 00:00:00+00'
           AND TIMESTAMPTZ '2026-02-01 12:00:00+00' AND end_time > TIMESTAMPTZ '2026-01-31 12:00:00+00'
           AND sender_address IS NOT NULL),
k AS (SELECT DISTINCT sender_address, recipient_address FROM mail_events WHERE {_MAIL}
      AND "timestamp" BETWEEN TIMESTAMPTZ '2026-01-01 12:00:00+00' AND TIMESTAMPTZ '2026-01-31 21:00:00+00'
      AND "timestamp" < TIMESTAMPTZ '2026-02-01 00:00:00+00')
SELECT {_COLS}, 'Unusual recipient' AS anomaly FROM r
WHERE EXISTS (SELECT 1 FROM k) AND NOT EXISTS (SELECT 1 FROM k WHERE k.sender_address IS NOT DISTINCT FROM r.sender_address
                  AND k.recipient_address IS NOT DISTINCT FROM r.recipient_address)
QUALIFY row_number() OVER (PARTITION BY sender_address, recipient_address ORDER BY {_CTX_ORDER}) = 1
"""

ORACLE_SQL.update({
    "anomaly_report": ANOMALY_REPORT_SQL,
    "event_scan_mail": EVENT_SCAN_MAIL_SQL,
    "source_high_water_marks": HIGH_WATER_MARKS_SQL,
    "empty_baseline_guard": EMPTY_BASELINE_GUARD_SQL,
})
