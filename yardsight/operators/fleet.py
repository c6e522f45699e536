"""Deliveries, GPS pings and the fleet board.

A ping belongs to the truck's delivery whose [departed, arrived] interval
(open deliveries run to ``as_of``) contains the ping time.  Instead of an
equi-join on truck alone, which pairs every ping with every trip of its
truck, each delivery is expanded to the UTC days it spans and the join is
on (truck_id, day) followed by the exact interval test.  A busy truck is
spread over as many join keys as it has days on the road.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.units import exact_tons
from ..functions.geo import haversine_miles, initial_bearing_deg
from ..functions.time import date_key, iana_zone, local_date, minute_boundaries, seconds_between
from ..functions.units import lbs_to_tons, round_half_even
from .ordered import lag_across_buckets

ROUTE_ARROW = " → "   # separator between from- and to-site codes in a route label
MAX_SPEED_MPH = 999.0

PING_COLUMNS = ["ping_id", "truck_id", "delivery_id", "latitude", "longitude", "speed_mph",
                "heading_deg", "recorded_at_utc", "received_at_utc"]


def site_codes(locations: DataFrame) -> DataFrame:
    """site_id -> site_code and IANA zone (one row per site)."""
    return (locations.groupBy("site_id")
            .agg(F.first("site_code").alias("site_code"),
                 F.first("time_zone_id").alias("time_zone_id"))
            .withColumn("zone", iana_zone(F.col("time_zone_id"))).drop("time_zone_id"))


def delivery_weights(deliveries: DataFrame, tagged_units: DataFrame) -> DataFrame:
    """delivery_id -> summed unit weight of its listed units (repeats count each time)."""
    listed = deliveries.select("delivery_id", F.explode("item_ids").alias("item_id"))
    return (listed.join(tagged_units.select("item_id", "weight_lbs"), "item_id", "inner")
            .groupBy("delivery_id").agg(F.sum("weight_lbs").alias("lbs")))


def deliveries_view(deliveries: DataFrame, tagged_units: DataFrame,
                    locations: DataFrame) -> DataFrame:
    sites = site_codes(locations)
    frm = sites.select(F.col("site_id").alias("from_site_id"),
                       F.col("site_code").alias("from_site_code"), "zone")
    to = sites.select(F.col("site_id").alias("to_site_id"), F.col("site_code").alias("to_site_code"))
    d = (deliveries.join(frm, "from_site_id", "left").join(to, "to_site_id", "left")
         .join(delivery_weights(deliveries, tagged_units), "delivery_id", "left"))
    lbs = F.coalesce(F.col("lbs"), F.lit(0).cast("decimal(22,2)"))
    transit = F.when(F.col("arrived_at_utc").isNotNull(),
                     minute_boundaries(F.col("departed_at_utc"), F.col("arrived_at_utc")))
    return d.select(
        "delivery_id", "truck_id", "from_site_code", "to_site_code", "status",
        "departed_at_utc", "arrived_at_utc",
        date_key(local_date(F.col("departed_at_utc"), F.col("zone"))).alias("departed_date_key"),
        transit.cast("int").alias("transit_minutes"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("item_count"),
        lbs_to_tons(lbs, 3).alias("weight_tons"))


def delivery_measures(view: DataFrame) -> DataFrame:
    return view.agg(
        F.count(F.lit(1)).alias("delivery_count"),
        F.avg("transit_minutes").alias("avg_transit_minutes"),
        F.sum("weight_tons").cast("decimal(22,3)").alias("tons_delivered"))


def route_table(view: DataFrame) -> DataFrame:
    route = F.concat_ws(ROUTE_ARROW, F.col("from_site_code"), F.col("to_site_code"))
    return (view.withColumn("route", route).groupBy("route")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.avg("transit_minutes").alias("avg_transit_minutes"))
            .orderBy(F.col("deliveries").desc(), "route"))


def trucks_on_delivery(deliveries: DataFrame) -> DataFrame:
    per_truck = deliveries.groupBy("truck_id").agg(
        F.max(F.col("status") == "InTransit").alias("active"))
    return per_truck.agg(F.count(F.lit(1)).alias("trucks"),
                         F.count_if(F.col("active")).alias("on_delivery"))


def _bad_position() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return (lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
            | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))


def classify_pings(gps_pings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Distinct pings with a ``reject_reason`` (null when accepted)."""
    trucks = deliveries.select("truck_id").distinct().withColumn("_known", F.lit(True))
    p = gps_pings.distinct().join(trucks, "truck_id", "left")
    reason = (F.when(_bad_position(), "bad position")
              .when(F.col("_known").isNull(), "unknown truck"))
    return p.withColumn("reject_reason", reason).drop("_known")


def clean_ping_values(p: DataFrame) -> DataFrame:
    # greatest and least skip nulls, but a missing speed stays missing.
    speed = F.when(F.col("speed_mph").isNotNull(),
                   F.least(F.greatest(F.col("speed_mph"), F.lit(0.0)), F.lit(MAX_SPEED_MPH)))
    return p.select(
        "ping_id", "truck_id",
        round_half_even(F.col("latitude"), 6).cast("decimal(9,6)").alias("latitude"),
        round_half_even(F.col("longitude"), 6).cast("decimal(9,6)").alias("longitude"),
        round_half_even(speed, 1).cast("decimal(5,1)").alias("speed_mph"),
        F.pmod(F.col("heading_deg"), F.lit(360)).cast("smallint").alias("heading_deg"),
        "recorded_at_utc", "received_at_utc")


def attach_deliveries(pings: DataFrame, deliveries: DataFrame, as_of: Column) -> DataFrame:
    """One row per ping_id with the delivery in transit at the ping time (latest departed).

    The final aggregation is keyed by ping_id alone, so it also collapses
    copies of a ping (they are exact and match the same trips); its
    buffers are fixed-width, so it stays a hash aggregate.
    """
    d = deliveries.select(
        F.col("truck_id").alias("_truck"), "delivery_id", "departed_at_utc",
        F.coalesce(F.col("arrived_at_utc"), as_of).alias("_end"))
    d = d.where(F.col("_end") >= F.col("departed_at_utc")).withColumn(
        "_day", F.explode(F.sequence(F.to_date("departed_at_utc"), F.to_date("_end"))))
    p = pings.withColumn("_day", F.to_date("recorded_at_utc"))
    cond = ((p["truck_id"] == d["_truck"]) & (p["_day"] == d["_day"])
            & (d["departed_at_utc"] <= p["recorded_at_utc"]) & (p["recorded_at_utc"] <= d["_end"]))
    j = p.join(d, cond, "left")
    keep = [c for c in pings.columns if c != "ping_id"]
    pick = F.max_by(F.col("delivery_id"), F.col("departed_at_utc"))
    return j.groupBy("ping_id").agg(*[F.first(c).alias(c) for c in keep],
                                    pick.alias("delivery_id"))


def gps_ping_ingest(gps_pings: DataFrame, deliveries: DataFrame, as_of: Column) -> DataFrame:
    """Accepted pings: cleaned values and the delivery they belong to.

    Valid positions of known trucks are kept (the truck list is small and
    semi-joined), cleaned, attached by the bucketed interval join, and
    collapsed to one row per ping_id in the same aggregation.
    """
    trucks = deliveries.select("truck_id").distinct()
    ok = gps_pings.where(~_bad_position()).join(trucks, "truck_id", "left_semi")
    return attach_deliveries(clean_ping_values(ok), deliveries, as_of).select(*PING_COLUMNS)


def rejected_pings(gps_pings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Quarantine rows: the raw ping and why it was rejected."""
    return classify_pings(gps_pings, deliveries).where(F.col("reject_reason").isNotNull())


def latest_positions(pings: DataFrame) -> DataFrame:
    """The ping with the largest recorded time (ties: largest ping_id) per truck."""
    cols = ["ping_id", "latitude", "longitude", "speed_mph", "heading_deg",
            "recorded_at_utc", "delivery_id"]
    last = F.max_by(F.struct(*cols), F.struct("recorded_at_utc", "ping_id"))
    return pings.groupBy("truck_id").agg(last.alias("p")).select(
        "truck_id", *[F.col(f"p.{c}").alias(c) for c in cols])


def fleet_status(deliveries: DataFrame, pings: DataFrame, operators: DataFrame,
                 locations: DataFrame) -> DataFrame:
    sites = site_codes(locations)
    trucks = deliveries.select("truck_id").distinct()
    active = (deliveries.where(F.col("status") == "InTransit")
              .select("truck_id", "delivery_id", "from_site_id", "to_site_id",
                      "driver_operator_id", F.size("item_ids").alias("items_on_board"))
              .join(sites.select(F.col("site_id").alias("from_site_id"),
                                 F.col("site_code").alias("from_site_code")), "from_site_id", "left")
              .join(sites.select(F.col("site_id").alias("to_site_id"),
                                 F.col("site_code").alias("to_site_code")), "to_site_id", "left")
              .join(operators.select(F.col("operator_id").alias("driver_operator_id"),
                                     F.col("display_name").alias("driver_name")),
                    "driver_operator_id", "left"))
    pos = latest_positions(pings).select(
        "truck_id", "latitude", "longitude", "speed_mph",
        F.col("recorded_at_utc").alias("last_ping_at_utc"))
    out = trucks.join(active, "truck_id", "left").join(pos, "truck_id", "left")
    return out.select(
        "truck_id", F.col("delivery_id").isNotNull().alias("on_delivery"), "delivery_id",
        "from_site_code", "to_site_code", "driver_name",
        F.coalesce(F.col("items_on_board"), F.lit(0)).cast("long").alias("items_on_board"),
        "latitude", "longitude", "speed_mph", "last_ping_at_utc")


def delivery_route(pings: DataFrame, delivery_id: int) -> DataFrame:
    return (pings.where(F.col("delivery_id") == delivery_id)
            .select("ping_id", "latitude", "longitude", "speed_mph", "heading_deg",
                    "recorded_at_utc")
            .orderBy("recorded_at_utc", "ping_id"))


def route_legs(pings: DataFrame) -> DataFrame:
    """Distance, bearing and implied speed between consecutive pings of each delivery."""
    p = pings.where(F.col("delivery_id").isNotNull()).select(
        "ping_id", "delivery_id", "recorded_at_utc",
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"))
    # Previous ping per delivery, computed in (delivery, day) windows with a boundary
    # table, so a trip left open for a long time never lands in one task.
    p = lag_across_buckets(p, ["delivery_id"], F.to_date("recorded_at_utc"),
                           ["recorded_at_utc", "ping_id"],
                           ["ping_id", "lat", "lon", "recorded_at_utc"], prefix="_p_")
    p = (p.withColumnRenamed("_p_ping_id", "prev_ping_id").withColumnRenamed("_p_lat", "plat")
         .withColumnRenamed("_p_lon", "plon").withColumnRenamed("_p_recorded_at_utc", "pts")
         .where(F.col("prev_ping_id").isNotNull()))
    dist = haversine_miles(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon"))
    elapsed = seconds_between(F.col("pts"), F.col("recorded_at_utc"))
    return p.select(
        "ping_id", "delivery_id", "prev_ping_id",
        dist.alias("distance_miles"),
        initial_bearing_deg(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon"))
        .alias("bearing_deg"),
        elapsed.alias("elapsed_s"),
        F.when(elapsed != 0, dist / (elapsed / 3600.0)).alias("implied_mph"))


def truck_map_points(gps_pings: DataFrame, deliveries: DataFrame, trucks: DataFrame) -> DataFrame:
    """Every distinct accepted position of each truck, with the truck's code where it is known."""
    known = deliveries.select("truck_id").distinct()
    ok = gps_pings.where(~_bad_position()).join(known, "truck_id", "left_semi")
    points = clean_ping_values(ok).select("truck_id", "latitude", "longitude").distinct()
    return points.join(trucks.select("truck_id", "truck_code"), "truck_id", "left").select(
        "truck_id", "truck_code", "latitude", "longitude")


def delivery_shortages(deliveries: DataFrame, scan_events: DataFrame, tagged_units: DataFrame) -> DataFrame:
    """Each delivery's load list against its load and unload scans.

    Lists and scans are reduced to one row per delivery and unit before they are
    joined on both, so neither a long list nor a much scanned unit is one task's work.
    """
    key = ["delivery_id", "item_id"]
    listed = (deliveries.select("delivery_id", F.explode("item_ids").alias("item_id"))
              .where(F.col("item_id").isNotNull()).distinct().withColumn("listed", F.lit(True)))
    scanned = (scan_events.where(F.col("event_type").isin("LoadTruck", "Deliver") & F.col("delivery_id").isNotNull())
               .groupBy(*key).agg(F.bool_or(F.col("event_type") == "LoadTruck").alias("loaded"),
                                  F.bool_or(F.col("event_type") == "Deliver").alias("unloaded")))
    units = (listed.join(scanned, key, "full")
             .join(deliveries.select("delivery_id", "status"), "delivery_id")
             .join(tagged_units.select("item_id", "weight_lbs"), "item_id", "left"))
    on_list, unloaded = F.coalesce("listed", F.lit(False)), F.coalesce("unloaded", F.lit(False))
    missing = on_list & ~unloaded & (F.col("status") == "Delivered")
    counts = units.groupBy("delivery_id").agg(
        F.count_if(on_list).alias("listed"), F.count_if(on_list & F.col("loaded")).alias("loaded"),
        F.count_if(on_list & unloaded).alias("unloaded"), F.count_if(~on_list).alias("unlisted"),
        F.count_if(missing).alias("missing"), F.sum(F.when(missing, F.col("weight_lbs"))).alias("lbs"))
    zero = F.lit(0).cast("long")
    return deliveries.select("delivery_id", "status").join(counts, "delivery_id", "left").select(
        "delivery_id", "status", *[F.coalesce(c, zero).alias(c) for c in
                                   ("listed", "loaded", "unloaded", "unlisted", "missing")],
        exact_tons(F.coalesce("lbs", F.lit(0))).alias("missing_tons"))
