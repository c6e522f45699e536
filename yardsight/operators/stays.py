"""Location stays and dwell statistics.

A stay starts with any event that puts a unit at a known location and
ends at the unit's next event in scan-time order, whatever its type.  The
location filter is applied after the next event is found, so a CheckOut
ends a stay without starting one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import date_key, local_date, minute_boundaries
from ..functions.units import exact_tons
from .ordered import lead_across_buckets
from .quantiles import exact_percentile
from .scanlog import distinct_events, located

PROCESS_LOCATION_TYPES = ("Dock", "Bay", "Staging", "Quarantine")


def location_stays(scan_events: DataFrame, locations: DataFrame, as_of: Column) -> DataFrame:
    """One row per stay; the next event per unit is found in (unit, month) windows.

    Windows per (unit, month) plus a boundary table (first event of the
    unit's next active month) spread even a unit with a very long history
    over many tasks.  Copies of an event lie in one window, so one shuffle and
    one sort serve both to drop them and to find the next event.
    """
    log = scan_events.withColumn("month", F.trunc(F.to_date("scanned_at_utc"), "month"))
    ev = distinct_events(log, "item_id", "month", "scanned_at_utc", "event_id", "to_location_id",
                         dealt_by=["item_id", "month"])
    nxt = (lead_across_buckets(ev, ["item_id"], F.col("month"), ["scanned_at_utc", "event_id"],
                               ["scanned_at_utc"], prefix="_next_")
           .withColumnRenamed("_next_scanned_at_utc", "departed_at_utc"))
    return described_stays(nxt, locations, as_of)


def described_stays(linked: DataFrame, locations: DataFrame, as_of: Column) -> DataFrame:
    """Stays from events with the time of their unit's next event; unknown locations have none."""
    locs = located(locations).select(F.col("location_id").alias("to_location_id"), "zone")
    stays = linked.join(locs, "to_location_id", "inner")
    end = F.coalesce(F.col("departed_at_utc"), as_of)
    minutes = minute_boundaries(F.col("scanned_at_utc"), end).cast("decimal(20,0)")
    dwell = F.round(minutes / F.lit(60).cast("decimal(2,0)"), 2).cast("decimal(10,2)")
    return stays.select(
        "event_id", "item_id",
        F.col("to_location_id").alias("location_id"),
        F.col("scanned_at_utc").alias("arrived_at_utc"),
        "departed_at_utc",
        F.col("departed_at_utc").isNull().alias("is_open"),
        dwell.alias("dwell_hours"),
        date_key(local_date(F.col("scanned_at_utc"), F.col("zone"))).alias("arrival_date_key"))


def dwell_by_location(stays: DataFrame, locations: DataFrame) -> DataFrame:
    """Units waiting, mean and exact P90 (inclusive, interpolated) of closed stays."""
    closed = F.when(~F.col("is_open"), F.col("dwell_hours").cast("double"))
    agg = stays.groupBy("location_id").agg(
        F.count_if(F.col("is_open")).alias("items_waiting"),
        F.avg(closed).alias("avg_dwell_hours"))
    p90 = exact_percentile(stays.where(~F.col("is_open")), ["location_id"], "dwell_hours",
                           0.9, "p90_dwell_hours")
    agg = agg.join(p90, "location_id", "left")
    return (agg.join(locations.select("location_id", "location_code", "location_type"),
                     "location_id", "left")
            .select("location_id", "location_code", "location_type", "items_waiting",
                    "avg_dwell_hours", "p90_dwell_hours"))


def process_dwell_by_location(stays: DataFrame, locations: DataFrame) -> DataFrame:
    proc = locations.where(F.col("location_type").isin(*PROCESS_LOCATION_TYPES)) \
        .select("location_id", "location_code")
    closed = stays.where(~F.col("is_open"))
    agg = closed.groupBy("location_id").agg(
        F.avg(F.col("dwell_hours").cast("double")).alias("process_dwell_hours"))
    return agg.join(proc, "location_id", "inner") \
        .select("location_id", "location_code", "process_dwell_hours")


def dwell_quantiles_approx(stays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and P90 of closed stays per location.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), so a location holding a large share of all stays
    never materialises its values in one task.
    """
    closed = stays.where(~F.col("is_open")) \
        .withColumn("h", F.col("dwell_hours").cast("double"))
    return closed.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("closed_stays"),
        F.percentile_approx("h", F.lit(0.5), accuracy).alias("p50_dwell_hours"),
        F.percentile_approx("h", F.lit(0.9), accuracy).alias("p90_dwell_hours"))


def stock_level_daily(stays: DataFrame, tagged_units: DataFrame, locations: DataFrame,
                      as_of: Column) -> DataFrame:
    """Units and tons on hand at each location at the end of every local day before ``as_of``.

    A stay counts from its local day of arrival up to the day before it ends.  Arrivals
    and departures are summed per location and day first; running sums over those few
    rows then give the levels, and each lasts until the next change.
    """
    zones = located(locations).select("location_id", "zone")
    end = F.least(F.coalesce("departed_at_utc", as_of), as_of)
    s = (stays.join(zones, "location_id").join(tagged_units.select("item_id", "weight_lbs"), "item_id", "left")
         .select("location_id", F.coalesce("weight_lbs", F.lit(0)).alias("lbs"),
                 local_date(F.col("arrived_at_utc"), F.col("zone")).alias("first"),
                 local_date(end, F.col("zone")).alias("after"))
         .where(F.col("first") < F.col("after")))
    change = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("sign")),
                               F.struct(F.col("after").alias("day"), F.lit(-1).alias("sign"))))
    changes = (s.select("location_id", "lbs", change.alias("c")).groupBy("location_id", F.col("c.day").alias("day"))
               .agg(F.sum("c.sign").alias("units"), F.sum(F.col("lbs") * F.col("c.sign")).alias("lbs")))
    by_day = Window.partitionBy("location_id").orderBy("day")
    levels = changes.select("location_id", "day", F.sum("units").over(by_day).alias("units"),
                            F.sum("lbs").over(by_day).alias("lbs"), F.lead("day").over(by_day).alias("next"))
    return levels.where(F.col("units") > 0).select(
        "location_id", F.explode(F.sequence(F.col("day"), F.date_sub("next", 1))).alias("stock_date"),
        F.col("units").cast("long").alias("units"), exact_tons(F.col("lbs")).alias("tons"))
