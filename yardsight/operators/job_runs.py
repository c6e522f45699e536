"""Health of scheduled jobs from their run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_findings(job_runs: DataFrame, as_of: Column) -> DataFrame:
    """Failed runs, runs that touched several days, and gaps of over an hour without success.

    A gap lies between neighbours among a job's first run, its successful runs and
    ``as_of``.  Later runs are left out.
    """
    runs = job_runs.where(F.col("started_at_utc") <= as_of)
    found = F.array_compact(F.array(F.when(F.col("status") == "Failed", F.lit("FailedRun")),
                                    F.when(F.col("affected_days") > 1, F.lit("LateData"))))
    by_run = runs.select("process_name", F.explode(found).alias("finding"), "run_id",
                         F.col("started_at_utc").alias("since_utc"),
                         F.lit(None).cast("timestamp").alias("until_utc"), "affected_days", "error_message")
    # Successes are lined up within a month; the next month's first one closes its last gap.
    good = runs.where(F.col("status") == "Succeeded").select("process_name", F.col("started_at_utc").alias("at"))
    ends = runs.groupBy("process_name").agg(F.min("started_at_utc").alias("first"))
    marks = (good.union(ends.select("process_name", "first")).union(ends.select("process_name", as_of))
             .distinct().withColumn("month", F.trunc("at", "month")))
    months = marks.groupBy("process_name", "month").agg(F.min("at").alias("opens"))
    after = months.select("process_name", "month", F.lead("opens").over(
        Window.partitionBy("process_name").orderBy("month")).alias("next_month"))
    order = Window.partitionBy("process_name", "month").orderBy("at")
    gaps = (marks.withColumn("next", F.lead("at").over(order)).join(after, ["process_name", "month"])
            .withColumn("until", F.coalesce("next", "next_month"))
            .where(F.col("until") > F.col("at") + F.expr("INTERVAL 1 HOUR")))
    return by_run.union(gaps.select(
        "process_name", F.lit("NoSuccess"), F.lit(None).cast("long"), "at", "until",
        F.lit(None).cast("int"), F.lit(None).cast("string")))


def newest_runs(job_runs: DataFrame, top: int = 5) -> DataFrame:
    """The runs with the largest ids and how long they took."""
    took = F.unix_millis("ended_at_utc") - F.unix_millis("started_at_utc")
    return (job_runs.select("run_id", "process_name", "run_source", "status", "started_at_utc",
                            took.alias("duration_ms"), "rows_extracted", "rows_written", "affected_days",
                            "error_message")
            .orderBy(F.col("run_id").desc()).limit(top))
