"""General operators against brute-force versions, on invented rows."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rentstar import session
from rentstar.operators import relational, temporal

D = datetime.date


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(7)
    days = [(k, D(2021, 1, 1) + datetime.timedelta(days=d), f"x{i}") for i, (k, d) in enumerate(
        (rnd.randint(1, 3), rnd.randint(0, 40)) for _ in range(120))]
    events = [(k, D(2021, 1, 1) + datetime.timedelta(days=rnd.randint(-5, 40)), rnd.randint(0, 3), rnd.choice(["a", "b", None]))
              for k in (1, 2, 3) for _ in range(25)]
    left = spark.createDataFrame(days, "k int, day date, tag string")
    right = spark.createDataFrame(events, "k int, on date, r int, v string")
    got = temporal.asof_join(left, right, ["k"], "day", "on", [F.col("r")], F.struct("on", "r", "v"), "hit")
    got = {(r.k, r.day, r.tag): (tuple(r.hit) if r.hit else None) for r in got.collect()}
    for k, day, tag in days:
        cands = [e for e in events if e[0] == k and e[1] <= day]
        best = max(cands, key=lambda e: (e[1], e[2]), default=None)
        want = (best[1], best[2], best[3]) if best else None
        if best:
            # Equal (on, rank) pairs may hold different values; any of them is a valid pick.
            ties = {(e[1], e[2], e[3]) for e in cands if (e[1], e[2]) == (best[1], best[2])}
            assert got[(k, day, tag)] in ties
        else:
            assert got[(k, day, tag)] is want


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_carry_last_matches_one_window(spark, reverse, inclusive):
    rnd = random.Random(11)
    # Key 1 holds most rows, like a bot-managed listing.
    rows = [(1 if rnd.random() < 0.7 else rnd.randint(2, 5),
             datetime.datetime(2021, 1, 1) + datetime.timedelta(minutes=rnd.randint(0, 60 * 24 * 20)),
             rnd.choice([None, "p", "q", "r"])) for _ in range(600)]
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = (
        spark.createDataFrame(rows, "k int, t timestamp, v string")
        .withColumn("day", F.to_date("t"))
        .withColumn("hour", F.date_trunc("hour", "t"))
    )
    got = temporal.carry_last(df, ["k"], "day", F.col("t"), F.col("v"), "c", inclusive=inclusive, reverse=reverse)
    nested = temporal.carry_last(
        df, ["k"], ["day", "hour"], F.col("t"), F.col("v"), "c", inclusive=inclusive, reverse=reverse
    )
    order = F.col("t").desc() if reverse else F.col("t").asc()
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    w = Window.partitionBy("k").orderBy(order).rowsBetween(*frame)
    want = sorted(map(tuple, df.withColumn("c", F.last("v", ignorenulls=True).over(w)).select("k", "t", "c").collect()), key=str)
    assert sorted(map(tuple, got.select("k", "t", "c").collect()), key=str) == want
    assert sorted(map(tuple, nested.select("k", "t", "c").collect()), key=str) == want


def test_consecutive_runs(spark):
    dates = [D(2021, 1, d) for d in (1, 2, 3, 5, 6, 9)]
    df = spark.createDataFrame([(1, d) for d in dates] + [(2, D(2021, 1, 1))], "k int, date date")
    got = sorted(tuple(r) for r in temporal.consecutive_runs(df, ["k"], "date").collect())
    assert got == [
        (1, D(2021, 1, 1), D(2021, 1, 3), 3),
        (1, D(2021, 1, 5), D(2021, 1, 6), 2),
        (1, D(2021, 1, 9), D(2021, 1, 9), 1),
        (2, D(2021, 1, 1), D(2021, 1, 1), 1),
    ]


def test_distinct_by_key_collapses_repeats_and_stops_on_conflicts(spark):
    same = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", 3)], "k int, s string, n int")
    assert relational.distinct_by_key(same, ["k"], "t").count() == 2
    clash = spark.createDataFrame([(1, "a", None), (1, "a", 4)], "k int, s string, n int")
    with pytest.raises(Exception, match="differing rows"):
        relational.distinct_by_key(clash, ["k"], "t").collect()


def test_mode_by_prefers_smaller_value_on_ties(spark):
    df = spark.createDataFrame([(1, 3, 7), (1, 2, 7), (1, None, None), (2, 5, None)], "k int, a int, b int")
    got = {r.k: (r.a, r.b) for r in relational.mode_by(df, ["k"], ["a", "b"], all_or_none=True).collect()}
    assert got == {1: (2, 7), 2: (None, None)}


def test_share_of_total_handles_zero_totals(spark):
    df = spark.createDataFrame([("m", 1, 0), ("m", 2, 0), ("n", 1, 1), ("n", 2, 3)], "p string, g int, v int")
    got = {(r.p, r.g): r.pct for r in relational.share_of_total(df, ["p"], "v", "t", "pct").collect()}
    assert got[("m", 1)] is None and float(got[("n", 2)]) == 75.0


def test_date_spine_excludes_its_end(spark):
    spine = temporal.date_spine(spark, "2021-01-01", "2022-12-31")
    assert spine.count() == 729
    assert spine.agg(F.max("date")).first()[0] == D(2022, 12, 30)


def test_top_row_per_key(spark):
    df = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 2), (1, "c", 9), (2, None, 1), (2, "z", None)], "k int, s string, n int"
    )
    got = {
        r.k: (r.s, r.n)
        for r in relational.top_row_per_key(df, ["k"], [F.desc_nulls_last("n"), F.asc("s")]).collect()
    }
    assert got == {1: ("c", 9), 2: (None, 1)}


def test_carry_many_matches_separate_windows(spark):
    rnd = random.Random(5)
    rows = [(1 if rnd.random() < 0.6 else 2,
             datetime.datetime(2021, 3, 1) + datetime.timedelta(minutes=rnd.randint(0, 60 * 24 * 6)),
             rnd.choice([None, "x", "y"])) for _ in range(300)]
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = (
        spark.createDataFrame(rows, "k int, t timestamp, v string")
        .withColumn("day", F.to_date("t"))
        .withColumn("minute", F.date_trunc("minute", "t"))
    )
    got = temporal.carry_many(
        df, ["k"], ["day", "minute"], F.col("t"),
        [(F.col("v"), "back", False, False), (F.col("v"), "ahead", True, True)],
    )
    fwd = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    bwd = Window.partitionBy("k").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("back", F.last("v", ignorenulls=True).over(fwd)).withColumn(
        "ahead", F.last("v", ignorenulls=True).over(bwd)
    )
    cols = ["k", "t", "back", "ahead"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.select(cols).collect()), key=str)


def test_rows_like_keeps_every_match_and_few_others(spark):
    rows = spark.range(20_000).select(F.col("id").alias("k"), F.lit("text").alias("v"))
    wanted = spark.range(0, 20_000, 100).select(F.col("id").alias("k"))
    found = {r.k for r in relational.rows_like(rows, wanted, ["k"]).collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 300


def test_a_task_gets_a_small_part_of_a_large_shuffle(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    session.prepare(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(5_000_000).select(F.xxhash64("id").alias("key")).repartition("key")  # 40 MB
        assert rows.select(F.spark_partition_id()).distinct().count() > 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_task_gets_a_small_part_even_if_the_session_asks_for_few(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    session.prepare(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        rows = spark.range(5_000_000).select(F.xxhash64("id").alias("key")).repartition("key")  # 40 MB
        assert rows.select(F.spark_partition_id()).distinct().count() > 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
