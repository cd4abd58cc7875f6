"""Properties of the operators against brute-force versions on small made-up rows."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from firstsight.operators.detect import detect_count, detect_novel, earliest_rows, novel_keys
from firstsight.operators.joins import salted_join, tiled_join

SCHEMA = "a string, b string, c string, timestamp timestamp"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
values = st.sampled_from(["x", "y", "X", " x", None])
rows_st = st.lists(st.tuples(values, values, values, st.integers(0, 5)), max_size=25)


def _df(spark, rows, partitions=3):
    data = [(a, b, c, T0 + dt.timedelta(minutes=m)) for a, b, c, m in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


def _brute_novel(recent, known):
    known_keys = {(a, b) for a, b, _, _ in known}
    best = {}
    for a, b, c, m in recent:
        if a is None or (a, b) in known_keys:
            continue
        rank = (m, c is None, c or "")
        if (a, b) not in best or rank < best[(a, b)][0]:
            best[(a, b)] = (rank, c, m)
    return {(k[0], k[1], v[1], T0.replace(tzinfo=None) + dt.timedelta(minutes=v[2])) for k, v in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recent=rows_st, known=rows_st.filter(lambda r: len(r) > 0))
def test_detect_novel_matches_brute_force(spark, recent, known):
    out = detect_novel(_df(spark, recent), _df(spark, known, 2), ["a", "b"], "a", ["c"], "n")
    got = {(r.a, r.b, r.c, r.timestamp) for r in out.collect()}
    assert got == _brute_novel(recent, known)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_st)
def test_set_against_itself_is_empty_and_equals_subtract(spark, rows):
    df = _df(spark, rows)
    assert novel_keys(df.select("a", "b"), df, ["a", "b"]).count() == 0
    other = _df(spark, rows[: len(rows) // 2])
    mine = {tuple(r) for r in novel_keys(df.select("a", "b").distinct(), other, ["a", "b"]).collect()}
    spark_subtract = {tuple(r) for r in df.select("a", "b").subtract(other.select("a", "b")).collect()}
    assert mine == spark_subtract


def test_partitioning_does_not_change_results(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.choice("xyz"), rnd.choice(["p", "q", None]), rnd.randint(0, 9)) for _ in range(300)]
    outs = []
    for n in (1, 4, 13):
        df = _df(spark, rows, n)
        outs.append(sorted(map(tuple, earliest_rows(df, ["a", "b"], ["c"]).collect()), key=repr))
    assert outs[0] == outs[1] == outs[2]


def test_count_detector_brute_force(spark):
    rnd = random.Random(3)
    recent = [(rnd.choice(["s1", "s2", None]), "r", "c", rnd.randint(0, 5)) for _ in range(40)]
    base = [(rnd.choice(["s1", "s3"]), "r", "c", 0) for _ in range(10)]
    out = {r.a: r for r in detect_count(_df(spark, recent), _df(spark, base), ["a"], "a", 5, "burst").collect()}
    for s in ("s1", "s2"):
        n = sum(1 for r in recent if r[0] == s)
        assert (s in out) == (n > 5)
        if s in out:
            assert out[s].recent_count == n
            assert out[s].baseline_count == sum(1 for r in base if r[0] == s)


def test_salted_join_equals_plain_join(spark):
    # one hot key holds most rows of the big side
    big = spark.createDataFrame([("hot" if i % 3 else f"k{i % 7}", i) for i in range(500)], "k string, v int")
    small = spark.createDataFrame([("hot", "f1"), ("hot", "f2"), ("k1", "f3"), ("none", "f4")], "k string, f string")
    salted = sorted(map(tuple, salted_join(big, small, ["k"], buckets=8).select("k", "v", "f").collect()))
    plain = sorted(map(tuple, big.join(small, "k").select("k", "v", "f").collect()))
    assert salted == plain


def test_tiled_join_equals_plain_join(spark):
    # "hot" has many rows on both sides, some of them twice; null keys match nothing
    big = spark.createDataFrame(
        [("hot" if i % 3 else f"k{i % 7}", i // 2) for i in range(300)] + [(None, 1)], "k string, v int")
    small = spark.createDataFrame(
        [("hot", f"f{i // 2}") for i in range(41)] + [("k1", "g"), ("k1", None), ("none", "h"), (None, "i")],
        "k string, f string")
    plain = sorted(map(tuple, big.join(small, "k").select("k", "v", "f").collect()), key=repr)
    for rows, matches in ((16, 4), (1000, 4), (16, 1000), (1000, 1000)):
        tiled = tiled_join(big, small, ["k"], rows, matches)
        assert sorted(map(tuple, tiled.select("k", "v", "f").collect()), key=repr) == plain
    assert tiled_join(big, small.where("false"), ["k"]).count() == 0


def test_hot_key_reduces_before_shuffle(spark):
    df = spark.range(20000).select(F.lit("hot").alias("a"), F.lit("b").alias("b"), F.lit("c").alias("c"),
                                   F.timestamp_seconds(F.col("id")).alias("timestamp"))
    plan = earliest_rows(df, ["a", "b"], ["c"])._jdf.queryExecution().executedPlan().toString()
    # partial aggregation runs before the exchange, so the hot key is one row per task
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
    (row,) = earliest_rows(df, ["a", "b"], ["c"]).collect()
    assert row.timestamp == dt.datetime(1970, 1, 1)
