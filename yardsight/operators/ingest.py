"""Landing the raw scan-event feed: typed, de-duplicated, references checked.

Every distinct event gets a ``reason`` (null when clean): unknown unit,
unknown operator, unknown from- or to-location.  Clean rows form the
append-only log; the others go to quarantine with their reason.  The
business date is taken in the zone of the to-location's site, else the
from-location's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import local_date
from ..sources.tables import SCHEMAS
from .scanlog import located

INGEST_COLUMNS = SCHEMAS["scan_events"].fieldNames() + ["business_date"]


def classify_scan_events(scan_events: DataFrame, tagged_units: DataFrame, operators: DataFrame,
                         locations: DataFrame) -> DataFrame:
    """Distinct events with business_date and a quarantine reason (null when clean).

    ``unknown`` has a bit for each reference that isn't registered; the reason names the first.
    """
    ev = scan_events.distinct()
    units = tagged_units.select("item_id", F.lit(True).alias("_unit"))
    ops = operators.select("operator_id", F.lit(True).alias("_op"))
    locs = located(locations).select("location_id", "zone")
    frm = locs.select(F.col("location_id").alias("from_location_id"), F.col("zone").alias("_fz"))
    to = locs.select(F.col("location_id").alias("to_location_id"), F.col("zone").alias("_tz"))
    j = (ev.join(units, "item_id", "left").join(ops, "operator_id", "left")
         .join(frm, "from_location_id", "left").join(to, "to_location_id", "left"))
    missing = {"unknown unit": F.col("_unit").isNull(),
               "unknown operator": F.col("_op").isNull(),
               "unknown from location": F.col("from_location_id").isNotNull() & F.col("_fz").isNull(),
               "unknown to location": F.col("to_location_id").isNotNull() & F.col("_tz").isNull()}
    reason = F.coalesce(*[F.when(absent, name) for name, absent in missing.items()])
    unknown = sum(F.when(absent, 1 << n).otherwise(0) for n, absent in enumerate(missing.values()))
    bd = local_date(F.col("scanned_at_utc"), F.coalesce(F.col("_tz"), F.col("_fz")))
    return j.select(*SCHEMAS["scan_events"].fieldNames(), bd.alias("business_date"),
                    reason.alias("reason"), unknown.cast("int").alias("unknown"))


def scan_event_ingest(scan_events: DataFrame, tagged_units: DataFrame, operators: DataFrame,
                      locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean log rows, quarantined rows with reason)."""
    c = classify_scan_events(scan_events, tagged_units, operators, locations)
    return (c.where(F.col("reason").isNull()).select(*INGEST_COLUMNS),
            c.where(F.col("reason").isNotNull()))
