"""Scan-log lookups: decoded log, unit history, recall trace, station feeds, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import local_date, seconds_between
from .ordered import lag_across_buckets
from .scanlog import IN_YARD_EVENTS, distinct_events, located

LATE_AFTER_SECONDS = 3600


def scan_event_details(scan_events: DataFrame, tagged_units: DataFrame, operators: DataFrame,
                       stations: DataFrame, locations: DataFrame) -> DataFrame:
    ev = distinct_events(scan_events)
    locs = locations.select("location_id", "location_code")
    frm = locs.select(F.col("location_id").alias("from_location_id"),
                      F.col("location_code").alias("from_location_code"))
    to = locs.select(F.col("location_id").alias("to_location_id"),
                     F.col("location_code").alias("to_location_code"))
    out = (ev.join(tagged_units.select("item_id", "tag_id"), "item_id", "inner")
           .join(operators.select("operator_id", F.col("display_name").alias("operator_name")),
                 "operator_id", "inner")
           .join(stations.select("station_id", "station_code"), "station_id", "left")
           .join(frm, "from_location_id", "left")
           .join(to, "to_location_id", "left"))
    return out.select("event_id", "item_id", "tag_id", "event_type", "operator_name",
                      "station_code", "from_location_code", "to_location_code", "delivery_id",
                      "reference", "pieces", "weight_lbs", "scanned_at_utc", "received_at_utc")


def recent_scans_by_station(scan_events: DataFrame, stations: DataFrame,
                            station_code: str | None = None, top: int = 50) -> DataFrame:
    ev = scan_events.select("event_id", "item_id", "event_type", "to_location_id",
                            "scanned_at_utc", "station_id")
    if station_code is not None and station_code.strip():
        st = stations.where(F.upper(F.trim(F.col("station_code"))) == station_code.strip().upper())
        ev = ev.join(st.select("station_id"), "station_id", "left_semi")
    return (distinct_events(ev.drop("station_id"))
            .orderBy(F.col("event_id").desc()).limit(top))


def heat_trace(tagged_units: DataFrame, scan_events: DataFrame, heat: str) -> DataFrame:
    units = tagged_units.where(F.upper(F.trim(F.col("heat_number"))) == heat.strip().upper()) \
        .select("item_id", "tag_id", "heat_number")
    ev = distinct_events(scan_events, "event_id", "item_id", "event_type", "from_location_id",
                         "to_location_id", "scanned_at_utc")
    return ev.join(units, "item_id", "inner").select(
        "event_id", "item_id", "tag_id", "heat_number", "event_type", "from_location_id",
        "to_location_id", "scanned_at_utc")


def item_history(tagged_units: DataFrame, scan_events: DataFrame, tag: str,
                 top: int = 200) -> DataFrame:
    unit = tagged_units.where(F.col("tag_id") == tag.strip().upper()).select("item_id")
    ev = scan_events.join(unit, "item_id", "left_semi")
    ev = distinct_events(ev, "event_id", "event_type", "from_location_id", "to_location_id",
                         "operator_id", "station_id", "delivery_id", "scanned_at_utc")
    return ev.orderBy(F.col("scanned_at_utc").desc(), F.col("event_id").desc()).limit(top)


def scan_sync_lag(scan_events: DataFrame, stations: DataFrame) -> DataFrame:
    ev = distinct_events(scan_events, "event_id", "station_id", "scanned_at_utc",
                         "received_at_utc")
    lag = seconds_between(F.col("scanned_at_utc"), F.col("received_at_utc"))
    agg = ev.withColumn("lag", lag).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_events"),
        F.avg("lag").alias("avg_lag_s"), F.max("lag").alias("max_lag_s"))
    return agg.join(stations.select("station_id", "station_code"), "station_id", "left") \
        .select("station_id", "station_code", "events", "late_events", "avg_lag_s", "max_lag_s")


def late_data_impact(scan_events: DataFrame, locations: DataFrame) -> DataFrame:
    """Per UTC arrival day: events, distinct business days they touched, lateness."""
    ev = distinct_events(scan_events, "event_id", "from_location_id", "to_location_id",
                         "scanned_at_utc", "received_at_utc")
    ev = ev.withColumn("arrival_date", F.to_date(F.col("received_at_utc")))
    lag = seconds_between(F.col("scanned_at_utc"), F.col("received_at_utc"))
    per_event = ev.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("late_events"),
        F.max(lag / 3600.0).alias("max_lag_hours"))
    sides = ev.select("arrival_date", "scanned_at_utc",
                      F.explode(F.array("from_location_id", "to_location_id")).alias("location_id"))
    locs = located(locations).select("location_id", "zone")
    touched = (sides.join(locs, "location_id", "inner")
               .select("arrival_date",
                       local_date(F.col("scanned_at_utc"), F.col("zone")).alias("bd"))
               .groupBy("arrival_date").agg(F.count_distinct("bd").alias("affected_days")))
    return (per_event.join(touched, "arrival_date", "left")
            .select("arrival_date", "events",
                    F.coalesce(F.col("affected_days"), F.lit(0)).cast("long").alias("affected_days"),
                    "late_events", "max_lag_hours"))


def missing_scans(scan_events: DataFrame) -> DataFrame:
    """Events that don't follow from the unit's event before them, by scan time.

    A movement between the two went unscanned or its scan got lost.  A unit's first event
    must be its receipt; later ones must leave from where the unit was last seen.
    """
    ev = distinct_events(scan_events, "event_id", "item_id", "event_type", "from_location_id",
                         "to_location_id", "scanned_at_utc")
    seen = lag_across_buckets(ev, ["item_id"], F.trunc(F.to_date("scanned_at_utc"), "month"),
                              ["scanned_at_utc", "event_id"],
                              ["event_id", "event_type", "to_location_id", "scanned_at_utc"])
    kind, before = F.col("event_type"), F.col("prev_event_type")
    leaves_from_there = (before.isin(*IN_YARD_EVENTS)
                         & F.col("from_location_id").eqNullSafe(F.col("prev_to_location_id")))
    fits = (F.when(kind == "Receive", F.col("prev_event_id").isNull())
            .when(kind == "CheckIn", before == "CheckOut")
            .when(kind == "Deliver", before == "LoadTruck")
            .otherwise(leaves_from_there))
    return seen.where(~F.coalesce(fits, F.lit(False))).select(
        "event_id", "item_id", "event_type", F.col("prev_event_id").alias("previous_event_id"),
        F.col("prev_to_location_id").alias("expected_location_id"), "from_location_id",
        F.col("prev_scanned_at_utc").alias("missing_after_utc"),
        F.col("scanned_at_utc").alias("missing_before_utc"))
