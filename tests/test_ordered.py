"""Bucketed order helpers agree with plain per-key windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from yardsight.operators.ordered import (ffill_across_buckets, lag_across_buckets,
                                         lead_across_buckets)


def frame(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        key = rnd.choice(["a", "a", "a", "b", "c"])        # "a" is a hot key
        day = rnd.choice([0, 1, 2, 5, 9])                  # gaps: empty buckets
        val = None if rnd.random() < 0.3 else rnd.randint(0, 50)
        rows.append((key, day, i, val))
    return spark.createDataFrame(rows, "k string, day int, seq int, v int")


def test_lag_and_lead_match_plain_windows(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("day", "seq")
    want = {r.seq: (r.p, r.n) for r in df.select(
        "seq", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()}
    lag = lag_across_buckets(df, ["k"], F.col("day"), ["day", "seq"], ["v"], prefix="p_")
    both = lead_across_buckets(lag, ["k"], F.col("day"), ["day", "seq"], ["v"], prefix="n_")
    got = {r.seq: (r.p_v, r.n_v) for r in both.collect()}
    assert got == want


def test_ffill_matches_plain_window(spark):
    df = frame(spark)
    w = Window.partitionBy("k").orderBy("day", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.seq: r.f for r in df.select(
        "seq", F.last("v", ignorenulls=True).over(w).alias("f")).collect()}
    got = {r.seq: r.f for r in ffill_across_buckets(df, ["k"], F.col("day"), ["day", "seq"],
                                                    "v", "f").collect()}
    assert got == want
