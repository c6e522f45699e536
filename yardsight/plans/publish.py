"""Publishing the daily scan-exception report.

For one business day: export the report rows as one CSV with a header,
named by the date; summarise (total, open, count per type); add to the
published list only exception ids that are not already there; and stamp
``published_at_utc`` on the exception rows just published.  The report
itself never filters on the stamp - the published list is the guard
against publishing twice.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import exceptions
from ..sources.store import Files

PUBLISHED_SCHEMA = T.StructType([T.StructField("exception_id", T.LongType()),
                                 T.StructField("business_date", T.DateType()),
                                 T.StructField("published_at_utc", T.TimestampType())])


def read_published(spark: SparkSession, path: str) -> DataFrame:
    if not Files(spark, path).exists(path):
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path)


def publish_exception_report(spark: SparkSession, scan_exceptions: DataFrame,
                             operators: DataFrame, stations: DataFrame, locations: DataFrame,
                             business_date: str, zone: str, export_dir: str,
                             published_path: str,
                             now: dt.datetime | None = None) -> dict[str, Any]:
    """Export, publish new rows, and return the summary and the stamped exception table."""
    now = now or dt.datetime.now(dt.timezone.utc)
    report = exceptions.scan_exception_report(scan_exceptions, operators, stations, locations,
                                              business_date, zone)
    # One business day of rejected scans is small and the file must be a single CSV.
    (report.coalesce(1).write.mode("overwrite").option("header", True)
     .csv(f"{export_dir.rstrip('/')}/scan-exceptions-{business_date}"))
    summary = exceptions.report_summary(report).collect()
    fresh = exceptions.new_for_publishing(report, read_published(spark, published_path))
    added = (fresh.select("exception_id").distinct()
             .withColumn("business_date", F.lit(business_date).cast("date"))
             .withColumn("published_at_utc", F.lit(now)))
    added = added.select(*PUBLISHED_SCHEMA.fieldNames())
    n_added = added.count()
    if n_added:
        added.write.mode("append").parquet(published_path)
    stamped = exceptions.stamp_published(scan_exceptions, fresh.select("exception_id"), now)
    return {"summary": summary, "published": n_added, "stamped": stamped}
