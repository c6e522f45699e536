"""Catalogue lookups, decoded views and small summaries behind the scanner and boards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import upper_trim
from ..functions.time import PLANT_ZONE, date_key, local_date
from .movement import ROLLUP_COLUMNS

ALL_SITES = "ALL"


def active_sites(locations: DataFrame) -> DataFrame:
    return (locations.where(F.col("site_is_active"))
            .select("site_id", "site_code", "site_name", "time_zone_id").distinct()
            .orderBy("site_code"))


def site_list(locations: DataFrame) -> DataFrame:
    """Report parameter list: an 'ALL' entry first, then the active sites."""
    sites = active_sites(locations).select("site_code", F.col("site_name").alias("label"),
                                           F.lit(1).alias("sort"))
    all_row = locations.limit(1).select(F.lit(ALL_SITES).alias("site_code"),
                                        F.lit("All sites").alias("label"), F.lit(0).alias("sort"))
    return all_row.unionByName(sites).orderBy("sort", "site_code").drop("sort")


def active_locations(locations: DataFrame, site_code: str | None = None) -> DataFrame:
    df = locations.where(F.col("is_active"))
    if site_code:
        df = df.where(F.upper(F.trim("site_code")) == site_code.strip().upper())
    return df.select("location_id", "location_code", "name", "location_type", "site_code") \
        .orderBy("location_code")


def product_catalog(products: DataFrame) -> DataFrame:
    return products.orderBy("product_code")


def item_by_tag(item_details: DataFrame, tag: str) -> DataFrame:
    return item_details.where(F.col("tag_id") == tag.strip().upper())


def items_at_location(current_inventory: DataFrame, location_id: int) -> DataFrame:
    """Units in the yard at one location, longest idle first."""
    return (current_inventory.where((F.col("status") == "InYard")
                                    & (F.col("location_id") == location_id))
            .orderBy(F.col("days_since_last_move").desc(), "item_id"))


def scan_exception_lookup(scan_exceptions: DataFrame, operators: DataFrame,
                          stations: DataFrame, locations: DataFrame, since: Column | None = None,
                          unresolved_only: bool = False, top: int | None = None) -> DataFrame:
    """Decoded rejected scans, newest first: all of them, or the ``top`` newest."""
    e = scan_exceptions
    if since is not None:
        e = e.where(F.col("occurred_at_utc") >= since)
    if unresolved_only:
        e = e.where(F.col("resolved_at_utc").isNull())
    e = (e.join(operators.select("operator_id", F.col("display_name").alias("operator_name")),
                "operator_id", "left")
         .join(stations.select("station_id", "station_code"), "station_id", "left")
         .join(locations.select("location_id", "location_code"), "location_id", "left"))
    out = (e.select("exception_id", "occurred_at_utc", "exception_type", "attempted_action",
                    "raw_tag", "message", "operator_name", "station_code", "location_code",
                    "resolved_at_utc", "resolved_by")
           .orderBy(F.col("occurred_at_utc").desc(), F.col("exception_id").desc()))
    return out if top is None else out.limit(max(1, int(top)))


def scan_exceptions_view(scan_exceptions: DataFrame) -> DataFrame:
    """Rejected scans with the plant-date key and a resolved flag (star-schema fact)."""
    return scan_exceptions.select(
        "*", date_key(local_date(F.col("occurred_at_utc"), PLANT_ZONE)).alias("date_key"),
        F.col("resolved_at_utc").isNotNull().alias("is_resolved"))


def fact_daily_movement(rollup: DataFrame) -> DataFrame:
    return rollup.select(date_key(F.col("business_date")).alias("date_key"), *ROLLUP_COLUMNS)


def dim_location(locations: DataFrame) -> DataFrame:
    return locations.select("location_id", "location_code", F.col("name").alias("location_name"),
                            "location_type", "capacity_tons", "is_active", "site_id", "site_code",
                            "site_name")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_code", "category", "description", "grade")


def dim_machine(machines: DataFrame, locations: DataFrame) -> DataFrame:
    return machines.join(locations.select("location_id", "location_code", "site_code"),
                         "location_id", "left").select(
        "machine_id", "machine_code", F.col("name").alias("machine_name"), "machine_type",
        "location_code", "site_code", "temp_warn_c", "temp_alarm_c")


def inventory_summary(current_inventory: DataFrame, scan_exceptions: DataFrame) -> DataFrame:
    """Board header: units, pieces and tons in the yard, and open rejected scans."""
    yard = current_inventory.where(F.col("status") == "InYard").agg(
        F.count(F.lit(1)).alias("items_in_yard"),
        F.coalesce(F.sum("pieces"), F.lit(0)).cast("long").alias("pieces"),
        F.coalesce(F.sum("weight_tons"), F.lit(0)).cast("decimal(22,3)").alias("tons"))
    exc = scan_exceptions.agg(F.count_if(F.col("resolved_at_utc").isNull())
                              .alias("open_exceptions"))
    return yard.crossJoin(exc)


def clean_tag_list(tags: Column, limit: int = 200) -> Column:
    """struct(tags, error): trimmed upper-case tags, blanks dropped, repeats removed."""
    cleaned = F.array_distinct(F.filter(F.transform(tags, upper_trim),
                                        lambda t: t != ""))
    error = F.when(F.size(cleaned) > limit,
                   F.lit(f"A delivery can carry at most {limit} tags."))
    return F.struct(cleaned.alias("tags"), error.alias("error"))


def etl_health(runs: DataFrame, now: Column) -> DataFrame:
    """Run-log signals: failed runs, no success in the last hour, runs touching several days."""
    last_ok = runs.where(F.col("status") == "Succeeded").agg(
        F.max("ended_at").alias("last_success"))
    flags = runs.select(
        "run_id", "status", "affected_days",
        (F.col("status") == "Failed").alias("failed"),
        (F.coalesce(F.col("affected_days"), F.lit(0)) > 1).alias("late_data"))
    stale = last_ok.select((F.col("last_success").isNull()
                            | (F.col("last_success") < now - F.expr("INTERVAL 1 HOUR")))
                           .alias("no_success_last_hour"))
    return flags.crossJoin(stale)


def gps_pings_view(pings: DataFrame) -> DataFrame:
    """Accepted pings with the plant-date key (trucks have no table of their own)."""
    return pings.select("*", date_key(local_date(F.col("recorded_at_utc"), PLANT_ZONE))
                        .alias("date_key"))


def map_trucks(fleet: DataFrame, locations: DataFrame, width: float = 800.0,
               height: float = 500.0, pad: float = 20.0) -> DataFrame:
    """Fleet rows with a position, projected onto a canvas fitted to all sites."""
    from ..functions.labels import project_xy
    extent = locations.agg(
        F.min(F.col("site_latitude").cast("double")).alias("min_lat"),
        F.max(F.col("site_latitude").cast("double")).alias("max_lat"),
        F.min(F.col("site_longitude").cast("double")).alias("min_lon"),
        F.max(F.col("site_longitude").cast("double")).alias("max_lon"))
    placed = fleet.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return project_xy(placed, "latitude", "longitude", extent, width, height, pad)


def session_lookup(operators: DataFrame, stations: DataFrame, locations: DataFrame,
                   badge: str, station_code: str) -> DataFrame:
    """The active operator of a badge at an active station, with its default location.

    Both sides are filtered to at most one row before they are combined.
    """
    op = operators.where(F.col("is_active")
                         & (F.upper(F.trim("badge_number")) == badge.strip().upper()))
    st = stations.where(F.col("is_active")
                        & (F.upper(F.trim("station_code")) == station_code.strip().upper()))
    pair = op.select("operator_id", "display_name", "role").crossJoin(
        F.broadcast(st.select("station_id", "station_code", "default_location_id")))
    return pair.join(locations.select(F.col("location_id").alias("default_location_id"),
                                      F.col("location_code").alias("default_location_code")),
                     "default_location_id", "left")


def recent_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """Latest runs of the run log with their duration in milliseconds."""
    ms = (F.unix_millis("ended_at") - F.unix_millis("started_at")).alias("duration_ms")
    return runs.select("*", ms).orderBy(F.col("run_id").desc()).limit(n)
