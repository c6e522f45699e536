"""Calendar dimension: one row per day with keys and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import date_key


def calendar_attributes(days: DataFrame, col: str = "date") -> DataFrame:
    d = F.col(col)
    dow = F.dayofweek(d)                         # Sunday=1 .. Saturday=7
    iso_dow = F.when(dow == 1, 7).otherwise(dow - 1)
    return days.select(
        date_key(d).alias("date_key"), d.alias("date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).alias("iso_week"),
        iso_dow.cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"))


def date_range(spark: SparkSession, start: str | dt.date | None,
               end: str | dt.date | None) -> DataFrame:
    """One row per day in [start, end]; empty for a missing or inverted range."""
    empty = spark.range(0).select(F.lit(None).cast("date").alias("date")).where(F.lit(False))
    if start is None or end is None:
        return empty
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    if e < s:
        return empty
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date"))


def days_between(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    """Days from lo to hi of a one-row bounds DataFrame (none when either is null)."""
    b = bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    return b.select(F.explode(F.sequence(F.col(lo), F.col(hi))).alias("date"))


def calendar_dim(spark: SparkSession, start, end, business_dates: DataFrame | None = None) -> DataFrame:
    """Calendar for [start, end] unioned with the span of the given business dates."""
    days = date_range(spark, start, end)
    if business_dates is not None:
        bounds = business_dates.agg(F.min("business_date").alias("lo"),
                                    F.max("business_date").alias("hi"))
        days = days.unionByName(days_between(bounds, "lo", "hi"))
    return calendar_attributes(days.distinct())


def extend_calendar(existing: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``wanted`` whose date_key is not yet stored (add only missing days)."""
    return wanted.join(existing.select("date_key"), "date_key", "left_anti")
