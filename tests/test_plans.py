"""Physical-plan checks: pushdown, pruning, no Python in the hot path, no cross joins."""

import os

from helpers import sf
from pyspark.sql import functions as F

from firstsight.functions.time import local_date
from firstsight.plans import backfill, baseline, mail, rules_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filters_reach_the_scan(spark):
    plan = _plan(mail.resume_window_mail(spark, sf("0.01")))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    plan = _plan(mail.mail_occurrence_rollup(spark, sf("0.01")))
    assert "In(event_id, [RECEIVED,SEND])" in plan
    assert "ReadSchema: struct<timestamp:timestamp,event_id:string,sender_address:string,recipient_address:string" in plan


def test_jobs_have_no_python_udf_or_cross_join(spark):
    data = sf("0.01")
    frames = [
        mail.resume_alerts(spark, data), mail.mail_novelty_approx(spark, data),
        mail.flagged_sender_activity(spark, data), rules_jobs.logon_new_host_detect(spark, data),
        rules_jobs.rule_novelty_ratio(spark, data), baseline.baseline_store_drift(spark, data),
        backfill.mail_daily_firsts(spark, data),
    ]
    for df in frames:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_baseline_is_semi_joined_before_the_difference(spark):
    plan = _plan(mail.resume_alerts(spark, sf("0.01")))
    assert "LeftSemi" in plan and "LeftAnti" in plan


def test_day_partitions_are_pruned(spark, tmp_path):
    data = sf("0.01")
    lake = str(tmp_path / "lake")
    for name in ("anomaly_rules", "event_sources", "poll_cursors", "mail_baseline"):
        spark.read.parquet(os.path.join(data, f"{name}.parquet")).write.parquet(os.path.join(lake, f"{name}.parquet"))
    events = spark.read.parquet(os.path.join(data, "mail_events.parquet"))
    events.withColumn("event_date", local_date(F.col("timestamp"), "UTC")).write.partitionBy("event_date") \
        .parquet(os.path.join(lake, "mail_events.parquet"))
    by_day = mail.resume_alerts(spark, lake)
    plain = mail.resume_alerts(spark, data)
    assert sorted(map(tuple, by_day.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert "PartitionFilters: [isnotnull(event_date" in _plan(by_day)
