"""The month of behaviour merged night by night, and the catch-up after a day's polls.
All rows are made up for the tests."""

import datetime as dt
import os

from helpers import MAIL_SCHEMA, build_mail_lake, mail_row
from firstsight.plans.rolling import RollingBaseline, baseline_daily_merge
from firstsight.sources.tables import Lake

ROWS = [
    mail_row(1, "2024-02-27 12:00:00", "ann", "aged", message="m"),
    mail_row(2, "2024-03-10 12:00:00", "ann", "old", message="m"),
    mail_row(3, "2024-03-11 12:00:00", "ann", "old", message="m", ingested="2024-03-29 12:00:00"),  # late
    mail_row(4, "2024-03-30 00:00:00", "ann", "edge", message="m", ingested="2024-03-29 23:00:00"),
    mail_row(5, "2024-03-30 12:00:00", "ann", "today", message="m"),
    mail_row(6, "2024-03-28 12:00:00", "ann", None, message="m"),
]


def found(rows):
    return sorted((r.combination["recipient_address"] or "-", r.first_occurrence.day, r.last_occurrence.day, r.events) for r in rows.collect())


def test_nights_add_up_to_the_month(spark, tmp_path):
    root = build_mail_lake(spark, str(tmp_path / "lake"), ROWS)
    nights = ["2024-03-27", "2024-03-29", "2024-03-30"]
    month = [("-", 28, 28, 1), ("edge", 30, 30, 1), ("old", 10, 11, 2)]
    assert found(baseline_daily_merge(spark, root, nights, "UTC", str(tmp_path / "three"))) == month
    assert found(baseline_daily_merge(spark, root, nights[-1:], "UTC", str(tmp_path / "one"))) == month
    # A repeated run changes nothing, and the aged contact has left the storage.
    assert found(baseline_daily_merge(spark, root, [*nights, nights[-1]], "UTC", str(tmp_path / "three"))) == month
    days = os.listdir(tmp_path / "three/stores/rolling/days")
    assert not [d for d in days if d == "event_day=2024-02-27" and os.listdir(tmp_path / "three/stores/rolling/days" / d)]


def test_a_night_reads_only_new_arrivals(spark, tmp_path):
    lake = Lake(spark, build_mail_lake(spark, str(tmp_path / "lake"), ROWS))
    store = RollingBaseline(spark, str(tmp_path / "store"), "UTC")
    store.run(lake, dt.date(2024, 3, 29))
    # Rows that an earlier run took are gone by now; the month still has them.
    spark.createDataFrame(ROWS[2:], MAIL_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/lake/mail_events.parquet")
    store.run(Lake(spark, str(tmp_path / "lake")), dt.date(2024, 3, 30))
    assert {r["values"][2]: r.events for r in store.month(dt.date(2024, 3, 30)).collect()} == {None: 1, "edge": 1, "old": 2}
