"""Rejected-scan reporting: counts by type, recent window, daily rate, publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import PLANT_ZONE, WINDOWS_TO_IANA, local_date, local_time, round_to_second
from ..functions.time import utc_instant, utc_literal
from .movement import daily_scans

REPORT_COLUMNS = ["exception_id", "occurred_local", "exception_type", "attempted_action",
                  "raw_tag", "message", "operator_name", "station_code", "location_code",
                  "resolution_status"]


def exceptions_by_type(scan_exceptions: DataFrame) -> DataFrame:
    return (scan_exceptions.groupBy("exception_type")
            .agg(F.count(F.lit(1)).alias("exceptions"),
                 F.count_if(F.col("resolved_at_utc").isNull()).alias("open_exceptions"))
            .orderBy(F.col("exceptions").desc(), "exception_type"))


def exceptions_last_24h(scan_exceptions: DataFrame, as_of: Column) -> DataFrame:
    t = F.col("occurred_at_utc")
    win = scan_exceptions.where((t >= as_of - F.expr("INTERVAL 1 DAY")) & (t <= as_of))
    return (win.groupBy("exception_type").agg(F.count(F.lit(1)).alias("exceptions"))
            .orderBy(F.col("exceptions").desc(), "exception_type"))


def exception_rate_daily(scan_exceptions: DataFrame, rollup: DataFrame) -> DataFrame:
    """Exceptions over (accepted movements + exceptions) per date, drilled across both facts."""
    scans = daily_scans(rollup).select(F.col("business_date").alias("date"),
                                       F.col("scans").cast("long").alias("scans"))
    exc = (scan_exceptions.select(local_date(F.col("occurred_at_utc"), PLANT_ZONE).alias("date"))
           .groupBy("date").agg(F.count(F.lit(1)).alias("exceptions")))
    j = scans.join(exc, "date", "full_outer")
    rate = F.when(F.col("exceptions").isNotNull(),
                  F.col("exceptions") / (F.coalesce(F.col("scans"), F.lit(0)) + F.col("exceptions")))
    return j.select("date", "scans", "exceptions", rate.alias("exception_rate"))


def report_window(business_date: str | dt.date, zone: str) -> tuple[dt.datetime, dt.datetime]:
    """UTC start of local midnight and start + 24 h (24 h also on clock-change days)."""
    from zoneinfo import ZoneInfo
    if isinstance(business_date, str):
        business_date = dt.date.fromisoformat(business_date)
    iana = WINDOWS_TO_IANA.get(zone, zone)
    local_midnight = dt.datetime.combine(business_date, dt.time(0), tzinfo=ZoneInfo(iana))
    start = local_midnight.astimezone(dt.timezone.utc)
    return start, start + dt.timedelta(hours=24)


def scan_exception_report(scan_exceptions: DataFrame, operators: DataFrame, stations: DataFrame,
                          locations: DataFrame, business_date: str | dt.date,
                          zone: str = "Central Standard Time") -> DataFrame:
    """Exceptions of one local business day with decoded names, in occurrence order."""
    start, end = report_window(business_date, zone)
    iana = WINDOWS_TO_IANA.get(zone, zone)
    t = F.col("occurred_at_utc")
    e = scan_exceptions.where((t >= utc_literal(start)) & (t < utc_literal(end)))
    e = (e.join(operators.select("operator_id", F.col("display_name").alias("operator_name")),
                "operator_id", "left")
         .join(stations.select("station_id", "station_code"), "station_id", "left")
         .join(locations.select("location_id", "location_code"), "location_id", "left"))
    status = F.when(F.col("resolved_at_utc").isNull(), "Open").otherwise("Resolved")
    return (e.select("exception_id",
                     round_to_second(local_time(t, iana)).alias("occurred_local"),
                     "exception_type", "attempted_action", "raw_tag", "message", "operator_name",
                     "station_code", "location_code", status.alias("resolution_status"),
                     "occurred_at_utc")
            .orderBy("occurred_at_utc", "exception_id").drop("occurred_at_utc"))


def report_summary(report: DataFrame) -> DataFrame:
    """Total, open count and count per type (descending) of a report."""
    by_type = report.groupBy("exception_type").agg(F.count(F.lit(1)).alias("exceptions"))
    tot = report.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("resolution_status") == "Open").alias("open"))
    return by_type.crossJoin(tot).orderBy(F.col("exceptions").desc(), "exception_type")


def new_for_publishing(report: DataFrame, published_ids: DataFrame) -> DataFrame:
    """Report rows whose exception id is not yet in the published list."""
    return report.join(published_ids.select("exception_id"), "exception_id", "left_anti")


def stamp_published(scan_exceptions: DataFrame, ids: DataFrame, at: dt.datetime) -> DataFrame:
    """The exception table with published_at_utc set for the given ids."""
    hit = ids.select("exception_id").distinct().withColumn("_hit", F.lit(True))
    return (scan_exceptions.join(hit, "exception_id", "left")
            .withColumn("published_at_utc",
                        F.when(F.col("_hit"), utc_literal(utc_instant(at)))
                        .otherwise(F.col("published_at_utc")))
            .drop("_hit").select(*scan_exceptions.columns))
