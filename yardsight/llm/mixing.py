"""Mixing sources to target weights that change over the course of training.

Each source has a schedule of weights over training time.  Its integral is the source's
share of the mix; its running integral is the source's cumulative demand for words, and
inverting that gives the time at which each of its documents is due.  Documents sorted
by this time form the training order.

A source never repeats more than ``most`` times; what it can't supply goes to the
others by weight.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardsight.session import fresh_store

WORD = r"[^\x20\x09-\x0D]+"
SHARE = 1.5          # words of the mix for each word of the corpus
MOST = 2             # passes over a source at most
BUCKET_ROWS = 4000   # documents whose running total one window adds up

#: Weights at evenly spaced times from start to end, given to the sources in turn.
#: They average 3, 1 and 2: the first fades out, the second comes in late.
SCHEDULES = ((4.5, 3.0, 1.5), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))


def integral(schedule: tuple[float, ...]) -> float:
    """Mean weight over time; weights change linearly between the given points."""
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:])) / (len(schedule) - 1)


def due_time(schedule: tuple[float, ...], demand: Column) -> Column:
    """Time in [0, 1] at which a source's demand has reached this share of its total."""
    spans = len(schedule) - 1
    areas = [(a + b) / 2 for a, b in zip(schedule, schedule[1:])]
    reached = list(accumulate(areas, initial=0.0))
    wanted = demand * reached[-1]
    time = None
    for k in reversed(range(spans)):
        rest = F.greatest(wanted - reached[k], F.lit(0.0))
        start, slope = schedule[k], schedule[k + 1] - schedule[k]
        root = F.sqrt(F.greatest(F.lit(start * start) + 2 * slope * rest, F.lit(0.0)))
        within = F.coalesce(F.try_divide(2 * rest, root + start), F.lit(0.0))
        here = (F.lit(k) + F.least(within, F.lit(1.0))) / spans
        time = here if time is None else F.when(wanted < reached[k + 1], here).otherwise(time)
    return time


def source_targets(sizes: DataFrame, schedules=SCHEDULES, share: float = SHARE, most: int = MOST) -> DataFrame:
    """One row per source: source, source_size, turn (position in ``schedules``) and target.

    ``sizes`` has source and size.  Sources take the schedules in turn in code-point
    order, null last.  Targets are proportional to the weights, except for sources that
    reach ``most`` times their size.
    """
    weights = F.array(*[F.lit(integral(s)) for s in schedules])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("turn", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                           % len(schedules))
               .withColumn("weight", F.element_at(weights, F.col("turn") + 1))
               .withColumn("limit", most * F.col("source_size")))
    # Sources reach their limits in the order of limit / weight.  The level (words per
    # unit of weight) is right where the sources before are at their limits and this isn't.
    everything = Window.partitionBy()
    first = Window.orderBy(F.col("limit") / F.col("weight"), "turn", F.col("source").asc_nulls_last())
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), zero)
    weight = F.sum("weight").over(first.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(left / weight <= F.col("limit") / F.col("weight"), left / weight)
    return (sources.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "turn",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, *, id_col: str = "doc_id", schedules=SCHEDULES, share: float = SHARE,
        most: int = MOST) -> DataFrame:
    """One row per document, in the order in which training first meets them.

    Columns: doc_id, size (words), source_size, target (of its source), taken (words the
    mix takes, repeats counted), passes (array of time and words, one per pass over the
    document).  The documents of a source are taken in the order of a hash of their id,
    whole, as often as the target asks for; the last one may be cut.

    A null text has no words; such documents have no passes and come last.  Null sources
    form one source.  Rows that repeat are documents of their own.  No rows give no rows.
    """
    spark = docs.sparkSession
    at = fresh_store(spark, "mix")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                 F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0))
                 .cast("long").alias("size"))
     .withColumn("draw", F.xxhash64("doc_id", "size")).write.parquet(at))
    sizes = spark.read.parquet(at)
    # A running total over a source is taken in two steps, so that none is one task's work.
    bits = max(1, math.ceil(math.log2(max(1, sizes.count() / BUCKET_ROWS))))
    sizes = sizes.withColumn("bucket", F.shiftright("draw", 64 - bits))
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))   # null sources join too
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
               .withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
               .select(source.alias("key"), "bucket", "ahead"))
    targets = source_targets(sizes, schedules, share, most).withColumn("key", source).drop("source")
    inner = (Window.partitionBy("key", "bucket").orderBy("draw", "doc_id")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sizes.withColumn("key", source).join(buckets.join(targets, "key"), ["key", "bucket"])
              .withColumn("start", F.col("ahead") + F.coalesce(F.sum("size").over(inner), F.lit(0))))
    passes = []
    for k in range(most):
        begins = k * F.col("source_size") + F.col("start")
        words = F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - begins))
        middle = F.least(F.try_divide(begins + words / 2, F.col("target")), F.lit(1.0))
        time = due_time(schedules[0], middle)
        for turn in range(1, len(schedules)):
            time = F.when(F.col("turn") == turn, due_time(schedules[turn], middle)).otherwise(time)
        passes.append(F.struct(time.alias("time"), words.alias("words")))
    out = placed.withColumn("passes", F.filter(F.array(*passes), lambda p: p["words"] > 0))
    return (out.select("doc_id", "size", "source_size", "target",
                       F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"]).alias("taken"),
                       "passes")
            .orderBy(F.try_element_at("passes", F.lit(1))["time"].asc_nulls_last(), "doc_id"))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents with their own columns, each as often as the mix takes it, in training order.

    A pass that takes less than half of a document is left out and any other takes it
    whole, so no text is cut.
    """
    passes = (mix(docs, **options).groupBy(F.col("doc_id").alias("_mixed"))
              .agg(F.max(F.struct("size", "passes")).alias("_mix"))
              .select("_mixed", F.col("_mix.size").alias("_size"), F.col("_mix.passes").alias("_passes")))
    due = F.explode(F.filter("_passes", lambda p: 2 * p["words"] >= F.col("_size")))
    mixed = docs.join(passes, docs["doc_id"].eqNullSafe(passes["_mixed"])).select(*docs.columns, due.alias("_pass"))
    return mixed.orderBy("_pass.time", "doc_id").select(*docs.columns)
