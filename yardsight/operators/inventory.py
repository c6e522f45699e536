"""Stock on hand: unit snapshots, per-location inventory, ageing and overdue reports.

All of these start from the unit state folded from the scan log (see
``scanlog.item_state``) and join it to the fixed-size reference tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import days_since, local_time, round_to_second
from ..functions.units import (aging_bucket, aging_bucket_sort, lbs_to_tons,
                               overdue_severity, ratio)
from .scanlog import located, unit_state

UNIT_COLS = ("item_id", "tag_id", "product_id", "heat_number", "pieces", "weight_lbs")


def exact_ratio(lbs: Column, capacity: Column, factor: int) -> Column:
    """lbs / (capacity x factor) with enough scale for one final rounding.

    Wide operands (sums) make Spark cut a decimal quotient to 6 places,
    which can flip a half-up rounding at 4 places; narrowing both sides
    first keeps 16 places.
    """
    den = capacity.cast("decimal(12,2)") * F.lit(factor).cast("decimal(4,0)")
    return lbs.cast("decimal(22,2)") / den


def unit_snapshot(tagged_units: DataFrame, scan_events: DataFrame, as_of: Column,
                  with_events_only: bool = True) -> DataFrame:
    """Units with state, per-unit tons and days idle as of a time."""
    st = unit_state(tagged_units, scan_events, UNIT_COLS, with_events_only)
    days = days_since(F.col("last_moved_at_utc"), as_of)
    return (st.withColumn("weight_tons", lbs_to_tons(F.col("weight_lbs"), 3))
            .withColumn("days_since_last_move", days))


def current_inventory(tagged_units: DataFrame, scan_events: DataFrame, as_of: Column) -> DataFrame:
    snap = unit_snapshot(tagged_units, scan_events, as_of)
    d = F.col("days_since_last_move")
    return snap.select(
        "item_id", "tag_id", "product_id", "heat_number", "status", "location_id", "pieces",
        "weight_tons", "last_moved_at_utc", "days_since_last_move",
        aging_bucket(d).alias("aging_bucket"), aging_bucket_sort(d).alias("aging_bucket_sort"))


def _units_in_yard(tagged_units: DataFrame, scan_events: DataFrame, as_of: Column) -> DataFrame:
    return unit_snapshot(tagged_units, scan_events, as_of).where(F.col("status") == "InYard")


def inventory_by_location(tagged_units: DataFrame, scan_events: DataFrame,
                          locations: DataFrame, as_of: Column) -> DataFrame:
    """Every active location with its stock; empty locations show zeros.

    Utilisation has room for any stock, however far above the capacity.
    """
    units = _units_in_yard(tagged_units, scan_events, as_of)
    per_loc = units.groupBy("location_id").agg(
        F.count("item_id").alias("item_count"),
        F.sum("pieces").alias("pieces"),
        F.sum("weight_lbs").alias("lbs"),
        F.min("last_moved_at_utc").alias("oldest_move_at_utc"))
    locs = locations.where(F.col("is_active"))
    out = locs.join(per_loc, "location_id", "left")
    lbs = F.coalesce(F.col("lbs"), F.lit(0).cast("decimal(22,2)"))
    cap = F.col("capacity_tons")
    # One division (lbs / (capacity x 20)) keeps the full scale before the final rounding.
    util = F.when(cap > 0, F.round(exact_ratio(lbs, cap, 20), 1))
    return out.select(
        "location_id", "site_code", "location_code", "location_type",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
        F.coalesce(F.col("pieces"), F.lit(0)).cast("long").alias("pieces"),
        lbs_to_tons(lbs, 2).alias("weight_tons"),
        cap.alias("capacity_tons"),
        util.alias("utilization_pct"),
        "oldest_move_at_utc")


def inventory_report_by_location(tagged_units: DataFrame, scan_events: DataFrame,
                                 locations: DataFrame, as_of: Column) -> DataFrame:
    """Location rows plus per-site subtotals and a grand total (ratio of sums)."""
    units = _units_in_yard(tagged_units, scan_events, as_of)
    per_loc = units.groupBy("location_id").agg(
        F.count("item_id").alias("items"), F.sum("pieces").alias("pieces"),
        F.sum("weight_lbs").alias("lbs"), F.max("days_since_last_move").alias("max_days"))
    base = (locations.where(F.col("is_active") & F.col("site_is_active"))
            .select("location_id", "site_code", "location_code", "capacity_tons")
            .join(per_loc, "location_id", "left"))
    rolled = base.rollup("site_code", "location_code").agg(
        F.sum(F.coalesce(F.col("items"), F.lit(0))).alias("items"),
        F.sum(F.coalesce(F.col("pieces"), F.lit(0))).alias("pieces"),
        F.sum(F.coalesce(F.col("lbs"), F.lit(0))).alias("lbs"),
        F.sum("capacity_tons").alias("capacity_tons"),
        F.max("max_days").alias("max_days_idle"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "Location").when(F.col("_gid") == 1, "Site")
             .otherwise("Total"))
    cap = F.col("capacity_tons")
    # One division (lbs / (capacity x 2000)) keeps the full scale before the final rounding.
    util = F.when(cap > 0, F.round(exact_ratio(F.col("lbs"), cap, 2000), 4).cast("decimal(9,4)"))
    return rolled.select(
        level.alias("row_level"), "site_code", "location_code",
        F.col("items").cast("long").alias("items"), F.col("pieces").cast("long").alias("pieces"),
        lbs_to_tons(F.col("lbs"), 3).alias("weight_tons"),
        cap.cast("decimal(12,2)").alias("capacity_tons"),
        util.alias("utilization"),
        F.col("max_days_idle").cast("int").alias("max_days_idle"))


def inventory_kpis(report: DataFrame) -> DataFrame:
    rows = report.where(F.col("row_level") == "Location")
    agg = rows.agg(
        F.sum("items").alias("items"),
        F.sum("weight_tons").alias("weight_tons"),
        F.sum("capacity_tons").alias("_cap"),
        F.count_if(F.col("utilization") >= 0.85).alias("locations_over_85"))
    util = F.when(F.col("_cap") > 0, F.round(F.col("weight_tons") / F.col("_cap"), 4)
                  .cast("decimal(9,4)"))
    return agg.select(F.col("items").cast("long").alias("items"),
                      F.col("weight_tons").cast("decimal(14,3)").alias("weight_tons"),
                      util.alias("utilization"),
                      F.col("locations_over_85").cast("long").alias("locations_over_85"))


def items_overdue(tagged_units: DataFrame, scan_events: DataFrame, products: DataFrame,
                  locations: DataFrame, as_of: Column, threshold: int = 30,
                  site_code: str | None = None) -> DataFrame:
    units = _units_in_yard(tagged_units, scan_events, as_of) \
        .where(F.col("days_since_last_move") >= threshold)
    locs = located(locations).select("location_id", "site_code", "location_code",
                                     F.col("name").alias("location_name"), "zone")
    prods = products.select("product_id", "product_code", "category", "description")
    # A unit whose location or product is unknown is overdue all the same.
    out = units.join(prods, "product_id", "left").join(locs, "location_id", "left")
    if site_code is not None:
        out = out.where(F.upper(F.trim(F.col("site_code"))) == site_code.strip().upper())
    local = round_to_second(local_time(F.col("last_moved_at_utc"), F.col("zone")))
    return out.select(
        "site_code", "location_code", "location_name", "tag_id", "product_code", "category",
        "description", "heat_number", "pieces",
        lbs_to_tons(F.col("weight_lbs"), 2).alias("weight_tons"),
        local.alias("last_moved_local"), "days_since_last_move",
        overdue_severity(F.col("days_since_last_move"), threshold).alias("severity"))


def overdue_kpis(overdue: DataFrame) -> DataFrame:
    agg = overdue.agg(
        F.count(F.lit(1)).alias("overdue_items"),
        F.count_if(F.col("severity") == "Critical").alias("critical_items"),
        F.sum("pieces").alias("pieces"),
        F.sum("weight_tons").alias("weight_tons"),
        F.max("days_since_last_move").alias("max_days"))
    return agg.select(
        F.col("overdue_items").cast("long"), F.col("critical_items").cast("long"),
        F.coalesce(F.col("pieces"), F.lit(0)).cast("long").alias("pieces"),
        F.coalesce(F.col("weight_tons"), F.lit(0)).cast("decimal(14,2)").alias("weight_tons"),
        F.col("max_days").cast("int"))


def _card_aggs() -> list[Column]:
    in_yard = F.col("status") == "InYard"
    return [
        F.count_if(in_yard).alias("items_in_yard"),
        F.sum(F.when(in_yard, F.col("weight_tons"))).alias("tons_on_hand"),
        F.count_if(in_yard & (F.col("days_since_last_move") >= 30)).alias("items_overdue_30d"),
        F.avg(F.when(in_yard, F.col("days_since_last_move").cast("double")))
         .alias("avg_days_since_move"),
    ]


def yard_overview_cards(tagged_units: DataFrame, scan_events: DataFrame, locations: DataFrame,
                        scan_exceptions: DataFrame, as_of: Column) -> DataFrame:
    snap = unit_snapshot(tagged_units, scan_events, as_of)
    units = snap.agg(*_card_aggs(), F.count_if(F.col("status") == "InTransit")
                     .alias("items_in_transit"))
    cap = locations.agg(F.sum("capacity_tons").alias("capacity_tons"))
    exc = scan_exceptions.agg(F.count_if(F.col("resolved_at_utc").isNull())
                              .alias("open_exceptions"))
    out = units.crossJoin(cap).crossJoin(exc)
    return out.select(
        F.col("items_in_yard").cast("long"),
        F.col("tons_on_hand").cast("decimal(22,3)"),
        F.col("capacity_tons").cast("decimal(19,2)"),
        ratio(F.col("tons_on_hand"), F.col("capacity_tons")).alias("utilization"),
        F.col("items_overdue_30d").cast("long"),
        "avg_days_since_move",
        F.col("items_in_transit").cast("long"),
        F.col("open_exceptions").cast("long"))


def yard_cards_by_site(tagged_units: DataFrame, scan_events: DataFrame, locations: DataFrame,
                       scan_exceptions: DataFrame, as_of: Column) -> DataFrame:
    snap = unit_snapshot(tagged_units, scan_events, as_of).where(F.col("status") == "InYard")
    loc_site = locations.select("location_id", "site_code")
    units = snap.join(loc_site, "location_id", "inner").groupBy("site_code").agg(*_card_aggs())
    sites = locations.groupBy("site_code").agg(F.sum("capacity_tons").alias("capacity_tons"))
    exc = (scan_exceptions.where(F.col("resolved_at_utc").isNull())
           .join(loc_site, "location_id", "inner")
           .groupBy("site_code").agg(F.count(F.lit(1)).alias("open_exceptions")))
    out = sites.join(units, "site_code", "left").join(exc, "site_code", "left")
    return out.select(
        "site_code",
        F.coalesce(F.col("items_in_yard"), F.lit(0)).cast("long").alias("items_in_yard"),
        F.col("tons_on_hand").cast("decimal(22,3)"),
        F.col("capacity_tons").cast("decimal(19,2)"),
        ratio(F.col("tons_on_hand"), F.col("capacity_tons")).alias("utilization"),
        F.coalesce(F.col("items_overdue_30d"), F.lit(0)).cast("long").alias("items_overdue_30d"),
        "avg_days_since_move",
        F.coalesce(F.col("open_exceptions"), F.lit(0)).cast("long").alias("open_exceptions"))


def stock_aging(tagged_units: DataFrame, scan_events: DataFrame, as_of: Column) -> DataFrame:
    inv = current_inventory(tagged_units, scan_events, as_of).where(F.col("status") == "InYard")
    return (inv.groupBy("aging_bucket", "aging_bucket_sort")
            .agg(F.count(F.lit(1)).alias("items_in_yard"),
                 F.sum("weight_tons").cast("decimal(22,3)").alias("tons"))
            .orderBy("aging_bucket_sort"))


def utilization_by_location(tagged_units: DataFrame, scan_events: DataFrame,
                            locations: DataFrame, as_of: Column) -> DataFrame:
    units = _units_in_yard(tagged_units, scan_events, as_of)
    per_loc = units.groupBy("location_id").agg(
        F.sum("weight_tons").cast("decimal(22,3)").alias("tons_on_hand"))
    out = per_loc.join(locations.select("location_id", "location_code", "capacity_tons"),
                       "location_id", "inner")
    util = ratio(F.col("tons_on_hand"), F.col("capacity_tons"))
    return (out.select("location_id", "location_code", "tons_on_hand", "capacity_tons",
                       util.alias("utilization"))
            .orderBy(F.col("utilization").desc_nulls_last(), "location_id"))


def item_details(tagged_units: DataFrame, scan_events: DataFrame, products: DataFrame,
                 locations: DataFrame, as_of: Column) -> DataFrame:
    snap = unit_snapshot(tagged_units, scan_events, as_of, with_events_only=False)
    out = (snap.join(products.select("product_id", "product_code", "category"),
                     "product_id", "left")
           .join(locations.select("location_id", "location_code", "site_code"),
                 "location_id", "left"))
    return out.select("item_id", "tag_id", "product_code", "category", "heat_number", "pieces",
                      "weight_lbs", "status", "location_code", "site_code",
                      "last_moved_at_utc", "days_since_last_move")


def search_items(tagged_units: DataFrame, scan_events: DataFrame, locations: DataFrame,
                 status: str | None = None, location_code: str | None = None,
                 site_code: str | None = None, top: int = 100) -> DataFrame:
    """Units filtered by optional predicates, newest movement first, top clamped to 1..1000.

    Absent parameters add no predicate at all, so the plan stays minimal.
    """
    top = max(1, min(1000, int(top)))
    st = unit_state(tagged_units, scan_events, ("item_id", "tag_id"), with_events_only=False)
    how = "inner" if (location_code or site_code) else "left"
    locs = locations.select("location_id", "location_code", "site_code")
    if location_code:
        locs = locs.where(F.upper(F.trim(F.col("location_code"))) == location_code.strip().upper())
    if site_code:
        locs = locs.where(F.upper(F.trim(F.col("site_code"))) == site_code.strip().upper())
    out = st.join(locs, "location_id", how)
    if status:
        out = out.where(F.upper(F.col("status")) == status.strip().upper())
    return (out.select("item_id", "tag_id", "status", "location_code", "site_code",
                       "last_moved_at_utc")
            .orderBy(F.col("last_moved_at_utc").desc_nulls_last(), F.col("item_id").asc())
            .limit(top))
