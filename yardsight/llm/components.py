"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: str) -> DataFrame:
    """Columns node and root for every node of the links (a, b), both longs.

    The root is the smallest node that can be reached.  Each round ties every node's
    larger neighbours to its smallest one, then each node and its smaller neighbours
    to the smallest of them, until only stars around the roots remain; the number of
    rounds grows with the logarithm of the longest path.  Rounds are written under
    ``store``, which all executors must share, so lost executors cost no more than
    the round they worked on.
    """
    spark = links.sparkSession
    links.select("a", "b").where("a <> b").distinct().write.parquet(f"{store}/0")
    edges, before, n = spark.read.parquet(f"{store}/0"), None, 0
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        larger = (both.where("next > node").join(least, "node")
                  .select(F.col("next").alias("node"), F.least("node", "least").alias("next")).distinct())
        least = larger.groupBy("node").agg(F.min("next").alias("least"))
        smaller = larger.join(least, "node")
        edges = (smaller.where("next > least").select("next", "least")
                 .union(least.select("node", "least")).distinct().toDF("a", "b"))
        n += 1
        edges.write.parquet(f"{store}/{n}")
        edges = spark.read.parquet(f"{store}/{n}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.toDF("node", "root")
    return stars.union(stars.select("root", "root").distinct())
