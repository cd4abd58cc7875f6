"""Registered streaming jobs: the list rules and the whole rule set, run
continuously over the event tables until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firstsight.plans.detection import LONG_ALERT_COLUMNS, Detection
from firstsight.plans.mail import MAIL_ALERT_COLUMNS
from firstsight.plans.schedule import RUN_AS_OF, RUN_ZONE, scheduled_clock
from firstsight.sources.store import state_root
from firstsight.sources.tables import EVENT_TIME
from firstsight.streaming.detect_stream import stream_all_rules, stream_rule

VPN_ALERT_COLUMNS = ["target_user_name", "attacker_address", "target_address", "device_host", "operation",
                     EVENT_TIME, "anomaly"]

LOGON_ALERT_COLUMNS = ["product", "target_user_name", "device_host", "logon_type", "attacker_address",
                       "event_class_id", EVENT_TIME, "anomaly"]


def mail_detect_stream(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                       state_dir: str | None = None) -> DataFrame:
    """EM1 over mail_events read as a stream from the saved cursor; the sink
    keeps one row per novel pair with its earliest qualifying context."""
    det = Detection.load(spark, data, scheduled_clock(as_of, zone))
    if not det.has_rule("EM1"):
        return det.empty_alerts(MAIL_ALERT_COLUMNS)
    return stream_rule(spark, det, "EM1", state_root(spark, state_dir), columns=MAIL_ALERT_COLUMNS)


def vpn_detect_stream(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                      state_dir: str | None = None) -> DataFrame:
    """VP1 over vpn_events read as a stream; one alert per user and new address."""
    det = Detection.load(spark, data, scheduled_clock(as_of, zone))
    if not det.has_rule("VP1"):
        return det.empty_alerts(VPN_ALERT_COLUMNS)
    return stream_rule(spark, det, "VP1", state_root(spark, state_dir), columns=VPN_ALERT_COLUMNS)


def logon_detect_stream(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                        state_dir: str | None = None) -> DataFrame:
    """LG1 over every logon table, each its own stream; one alert per product, user
    and new host."""
    det = Detection.load(spark, data, scheduled_clock(as_of, zone))
    if not det.has_rule("LG1"):
        return det.empty_alerts(LOGON_ALERT_COLUMNS)
    return stream_rule(spark, det, "LG1", state_root(spark, state_dir), columns=LOGON_ALERT_COLUMNS)


def all_rules_stream(spark: SparkSession, data: str, as_of: str = RUN_AS_OF, zone: str = RUN_ZONE,
                     state_dir: str | None = None) -> DataFrame:
    """Every valid rule over every polled table, each read as a stream with its
    own checkpoint, alerts upserted by (rule_code, product, key)."""
    det = Detection.load(spark, data, scheduled_clock(as_of, zone))
    return stream_all_rules(spark, det, state_root(spark, state_dir)).select(*LONG_ALERT_COLUMNS)
