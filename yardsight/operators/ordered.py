"""Order-dependent steps over long per-key sequences, split into time buckets.

A window partitioned only by a key sends the whole key to one task.  For
keys that can carry a large share of all rows (a machine's telemetry, a
busy station) the sequence is cut into (key, bucket) windows that run in
parallel, and the few rows whose neighbour lies in an earlier bucket are
fixed up from a small per-(key, bucket) boundary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lag_across_buckets(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                       cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` = value of c on the previous row per key in ``order``."""
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    out = b.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    # The windowed frame is already clustered by (keys, bucket): summarising it needs
    # no further shuffle and does not recompute the input.
    last = (out.groupBy(*keys, "_bucket")
            .agg(F.max_by(F.struct(*cols), F.col("_rn")).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    edge = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_prev_last"))
    out = out.join(edge, [*keys, "_bucket"], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop("_prev_last", "_bucket", "_rn")


def positions_across_buckets(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                             flag: Column | None = None, out: str = "pos",
                             flag_out: str = "flag_pos") -> DataFrame:
    """1-based position of each row per key in ``order`` (and among flagged rows).

    Per-bucket counts are prefix-summed over the small (key, bucket) table
    and added to row numbers inside each bucket.
    """
    b = df.withColumn("_bucket", bucket)
    if flag is not None:
        b = b.withColumn("_flag", flag.cast("boolean"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    res = b.withColumn("_rn", F.row_number().over(w))
    counts = [F.count(F.lit(1)).alias("_cnt")]
    if flag is not None:
        res = res.withColumn("_frn", F.sum(F.col("_flag").cast("long")).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
        counts.append(F.count_if(F.col("_flag")).alias("_fcnt"))
    # Summarise the windowed frame (already clustered by keys and bucket) so the
    # input is computed once.
    per = res.groupBy(*keys, "_bucket").agg(*counts)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    per = per.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    sel = [*keys, "_bucket", "_off"]
    if flag is not None:
        per = per.withColumn("_foff", F.coalesce(F.sum("_fcnt").over(before), F.lit(0)))
        sel.append("_foff")
    res = res.join(per.select(*sel), [*keys, "_bucket"], "left")
    res = res.withColumn(out, F.col("_off") + F.col("_rn"))
    if flag is not None:
        res = res.withColumn(flag_out, F.col("_foff") + F.col("_frn"))
    return res.drop("_bucket", "_rn", "_off", "_frn", "_foff", "_flag")


def lead_across_buckets(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                        cols: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` = value of c on the next row per key in ``order``.

    Rows are windowed per (key, bucket); the last row of a bucket takes the
    first row of the key's next non-empty bucket from a small boundary table.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    out = (b.withColumn("_rn", F.row_number().over(w))
           .withColumn("_is_last", F.lead(F.lit(1)).over(w).isNull()))
    for c in cols:
        out = out.withColumn(prefix + c, F.lead(c).over(w))
    firsts = out.where(F.col("_rn") == 1).select(*keys, "_bucket",
                                                 F.struct(*cols).alias("_first"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    edge = firsts.select(*keys, "_bucket", F.lead("_first").over(wb).alias("_next_first"))
    out = out.join(edge, [*keys, "_bucket"], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_is_last"), F.col(f"_next_first.{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop("_next_first", "_bucket", "_rn", "_is_last")


def ffill_across_buckets(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                         value: str, out: str) -> DataFrame:
    """Add ``out`` = the last non-null ``value`` strictly before each row, per key.

    Inside a (key, bucket) window the carried value comes from earlier rows
    of the bucket; otherwise from the latest non-null value of the key's
    earlier buckets, found on a small (key, bucket) table.
    """
    b = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, -1))
    res = b.withColumn("_in", F.last(value, ignorenulls=True).over(w))
    lasts = (res.groupBy(*keys, "_bucket")
             .agg(F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order)))
                  .alias("_bl")))
    wb = (Window.partitionBy(*keys).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = lasts.select(*keys, "_bucket",
                           F.last("_bl", ignorenulls=True).over(wb).alias("_carried"))
    res = res.join(carried, [*keys, "_bucket"], "left")
    return (res.withColumn(out, F.coalesce(F.col("_in"), F.col("_carried")))
            .drop("_in", "_carried", "_bucket"))
