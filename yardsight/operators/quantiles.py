"""Exact grouped percentiles without buffering a group in one task.

``percentile`` keeps every value of a group in memory.  Here each group is
first compressed to (value, count) pairs by a partially aggregated
group-by, then a running count over the distinct values locates the two
ranks around q x (n - 1) and interpolates between them.  Work per group
is bounded by its number of distinct values, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(df: DataFrame, keys: list[str], value: str, q: float,
                     out: str) -> DataFrame:
    """Inclusive percentile with linear interpolation per group (nulls ignored)."""
    vc = (df.where(F.col(value).isNotNull())
          .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    vc = (vc.withColumn("_cum", F.sum("_c").over(run))
          .withColumn("_n", F.sum("_c").over(whole)))
    pos = F.lit(q) * (F.col("_n") - 1)
    vc = vc.withColumn("_pos", pos).withColumn("_lo", F.floor(pos)).withColumn("_hi", F.ceil(pos))
    v = F.col(value).cast("double")
    agg = vc.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") > F.col("_lo"), v)).alias("_vlo"),
        F.min(F.when(F.col("_cum") > F.col("_hi"), v)).alias("_vhi"),
        F.first("_pos").alias("_pos"), F.first("_lo").alias("_lo"))
    res = F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    return agg.select(*keys, res.alias(out))
