"""The accepted scan log: de-duplication, in/out sides, unit state.

The log is append-only and may contain exact copies of a row (same
event_id).  Copies are exact, so a hash ``distinct`` over any projection
that keeps event_id collapses them; hashing on all columns also spreads a
unit with a very long history over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import iana_zone, local_date

# Event types whose to-location is where the unit now sits.
IN_YARD_EVENTS = ("Receive", "CheckIn", "Move", "Deliver")
STATUS_BY_EVENT = {"CheckOut": "CheckedOut", "LoadTruck": "InTransit"}


def distinct_events(scan_events: DataFrame, *cols: str, dealt_by: list[str] | None = None) -> DataFrame:
    """One row per event_id (copies collapse); optionally project first.

    Rows sharing an event_id are exact copies, so a hash ``distinct`` over
    any projection that keeps event_id yields one row per event.  This
    stays a hash aggregate (no sort), unlike ``dropDuplicates`` on strings.

    For a window that follows, ``dealt_by`` names its partition columns.  The rows
    are then shuffled by these alone and sorted by ``cols``, and each is kept once;
    the window needs no further shuffle, and no sort if it orders by ``cols`` too.
    """
    if cols and "event_id" not in cols:
        raise ValueError("the projection must keep event_id")
    df = scan_events.select(*cols) if cols else scan_events
    if dealt_by is None:
        return df.distinct()
    copies = Window.partitionBy(*df.columns).orderBy("event_id")
    return (df.repartition(*dealt_by).withColumn("_copy", F.row_number().over(copies))
            .where(F.col("_copy") == 1).drop("_copy"))


def located(locations: DataFrame) -> DataFrame:
    """Locations with the IANA zone of their site (small reference table)."""
    return locations.withColumn("zone", iana_zone(F.col("time_zone_id")))


def event_sides(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Unpivot each event into an Out side (from-location) and an In side (to-location).

    Null sides and sides at locations absent from ``locations`` are dropped.
    Adds ``direction``, ``location_id`` and the site-local ``business_date``.
    """
    keep = [c for c in events.columns if c not in ("from_location_id", "to_location_id")]
    sides = events.select(
        *keep,
        F.expr("stack(2, 'Out', from_location_id, 'In', to_location_id) "
               "as (direction, location_id)"))
    locs = located(locations).select("location_id", "zone")
    return (sides.where(F.col("location_id").isNotNull())
            .join(locs, "location_id", "inner")
            .withColumn("business_date", local_date(F.col("scanned_at_utc"), F.col("zone")))
            .drop("zone"))


def unit_categories(tagged_units: DataFrame, products: DataFrame) -> DataFrame:
    """item_id -> product_category (products is a fixed-size catalogue)."""
    return (tagged_units.select("item_id", "product_id")
            .join(products.select("product_id", F.col("category").alias("product_category")),
                  "product_id", "inner")
            .drop("product_id"))


def item_state(scan_events: DataFrame) -> DataFrame:
    """Fold the log per unit: last event by arrival order, newest scan time, event count.

    One aggregation keyed by item_id with map-side partial aggregation,
    so even a unit holding a large share of the log never lands whole in
    one task before being reduced.  Copies are harmless: max_by and max
    ignore them, the count is distinct on event_id.
    """
    last = F.max_by(F.struct("event_type", "to_location_id"), F.col("event_id"))
    folded = (scan_events.groupBy("item_id")
              .agg(last.alias("_last"),
                   F.max("scanned_at_utc").alias("last_moved_at_utc"),
                   F.count_distinct("event_id").alias("event_count")))
    etype = F.col("_last.event_type")
    status = F.when(etype.isin(*IN_YARD_EVENTS), "InYard")
    for ev, st in STATUS_BY_EVENT.items():
        status = status.when(etype == ev, st)
    return folded.select(
        "item_id",
        status.alias("status"),
        F.when(etype.isin(*IN_YARD_EVENTS), F.col("_last.to_location_id"))
         .cast("int").alias("location_id"),
        "last_moved_at_utc",
        "event_count")


def unit_state(tagged_units: DataFrame, scan_events: DataFrame,
               unit_cols: tuple[str, ...] = ("item_id", "tag_id"),
               with_events_only: bool = False) -> DataFrame:
    """Every tagged unit with its folded state (null state, count 0 without events)."""
    how = "inner" if with_events_only else "left"
    out = (tagged_units.select(*unit_cols)
           .join(item_state(scan_events), "item_id", how))
    return out.withColumn("event_count", F.coalesce(F.col("event_count"), F.lit(0)).cast("long"))


def in_yard(state: DataFrame) -> Column:
    return F.col("status") == "InYard"
