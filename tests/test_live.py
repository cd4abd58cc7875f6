"""The detection job that keeps running. All rows are made up for the tests."""

import datetime as dt
import os

from helpers import MAIL_SCHEMA, RULES_SCHEMA, build_mail_lake, mail_row, rules_rows, write_table

from firstsight.streaming.live import LiveDetection

DAY1 = dt.date(2024, 3, 1)


def arrive(spark, root, rows):
    spark.createDataFrame(rows, MAIL_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "mail_events.parquet"))


def run(spark, root, state, waves, restart=False):
    """Deliver the waves one by one to a running job, or to one started anew for each."""
    job = query = None
    for rows in waves:
        if query is None or restart:
            if query is not None:
                query.stop()
            job = LiveDetection(spark, root, state, DAY1, "UTC")
            query = job.start(every="0 seconds")
        if rows:
            arrive(spark, root, rows)
        query.processAllAvailable()
    query.stop()
    return job, sorted((str(r.day), r.key["sender_address"], r.key["recipient_address"] or "-", str(r.timestamp)) for r in job.alerts().collect())


WAVES = [
    [mail_row(1, "2024-02-10 12:00:00", "ann", "old"), mail_row(2, "2024-02-01 12:00:00", "ann", "aged"),
     mail_row(3, "2024-03-01 00:00:00", "ann", "edge", ingested="2024-02-29 23:59:00")],
    [mail_row(4, "2024-03-01 09:00:00", "ann", "old"),  # known
     mail_row(5, "2024-03-01 09:10:00", "ann", "new"), mail_row(6, "2024-03-01 09:05:00", "ann", None),
     mail_row(7, "2024-03-01 09:00:00", None, "bob"),  # no subject
     mail_row(8, "2024-03-01 10:00:00", "ann", "edge"),  # seen exactly at midnight, before it
     mail_row(9, "2024-03-01 10:00:00", "ann", "stale", end="2024-02-28 09:00:00")],
    [mail_row(10, "2024-03-01 09:01:00", "ann", "new", ingested="2024-03-01 12:00:00"),  # an earlier event, later
     mail_row(11, "2024-03-02 09:00:00", "ann", "new"),  # known since yesterday
     mail_row(12, "2024-03-02 09:00:00", "ann", "aged"),  # last seen over a month ago
     mail_row(13, "2024-03-02 09:00:00", "ann", "stale")],  # a stale record still teaches
]
ALERTS = [("2024-03-01", "ann", "-", "2024-03-01 09:05:00"), ("2024-03-01", "ann", "new", "2024-03-01 09:01:00"),
          ("2024-03-02", "ann", "aged", "2024-03-02 09:00:00")]


def lake_without_mail(spark, root):
    build_mail_lake(spark, root, WAVES[0])
    return root


def test_a_running_job_renews_its_baseline_at_midnight(spark, tmp_path):
    root = lake_without_mail(spark, str(tmp_path / "lake"))
    _, alerts = run(spark, root, str(tmp_path / "state"), [[], *WAVES[1:]])
    assert alerts == ALERTS


def test_restarts_and_lagging_files_change_nothing(spark, tmp_path):
    root = lake_without_mail(spark, str(tmp_path / "lake"))
    # The first of March arrives last, in a job started anew for each wave.
    _, alerts = run(spark, root, str(tmp_path / "state"), [[], WAVES[2], WAVES[1], []], restart=True)
    assert alerts == ALERTS


def test_behaviour_that_no_day_needs_is_dropped(spark, tmp_path):
    root, state = lake_without_mail(spark, str(tmp_path / "lake")), str(tmp_path / "state")
    later = [mail_row(20 + n, f"2024-0{m}-05 09:00:00", "ann", "old") for n, m in enumerate((4, 5, 6))]
    job, alerts = run(spark, root, state, [[], *WAVES[1:], *([row] for row in later)])
    assert {p for p in os.listdir(f"{state}/seen") if os.listdir(f"{state}/seen/{p}") and p.startswith("event")} == {"event_day=2024-06-05", "event_day=2024-05-05"}
    assert alerts[:3] == ALERTS  # alerts stay
    assert len(job.written) == 2


def test_without_a_baseline_nothing_is_new(spark, tmp_path):
    root = str(tmp_path / "lake")
    build_mail_lake(spark, root, WAVES[1])
    write_table(spark, root, "anomaly_rules", rules_rows(), RULES_SCHEMA)
    assert run(spark, root, str(tmp_path / "state"), [[]])[1] == []
