"""Distinct units and dwell percentiles for any period, from stored daily summaries.

Daily counts of distinct units and daily percentiles can't be added up, but sketches of
them can be merged.  One row per location and business day holds a sketch of the units
that moved and one of the dwell hours of the closed stays that began that day, so a
period is answered from as many small rows as it has days.  A sketch's size doesn't grow
with the day's scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import local_date, utc_literal
from ..operators.movement import categorized_events
from ..operators.ordered import lead_across_buckets
from ..operators.scanlog import distinct_events, event_sides, located
from ..operators.stays import location_stays
from ..session import fresh_store, pin_utc
from ..sources.store import PartitionStore
from ..sources.tables import YardTables
from .reports import AS_OF

UNIT_BITS = 12       # distinct units are off by about 1.6 %
DWELL_ITEMS = 400    # ranks of dwell hours are off by about 0.7 %

CELL = ["location_id", "business_date"]
SUMMARY = T.StructType([
    T.StructField("location_id", T.IntegerType()), T.StructField("business_date", T.DateType()),
    T.StructField("units", T.BinaryType()), T.StructField("closed_stays", T.LongType()),
    T.StructField("dwell", T.BinaryType()), T.StructField("business_month", T.StringType())])


class DailySummaries:
    """The stored summaries of a scan log, replaced by the day as scans arrive."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = PartitionStore(spark, f"{root}/days", "business_month", SUMMARY)

    def refresh(self, tables: YardTables, log: DataFrame, new: DataFrame | None = None) -> None:
        """Summarises the days that ``new`` events of the ``log`` touch, or all days."""
        record = self.store.commit_record()
        version = record["version"] + 1
        cells = None
        if new is not None:
            at = f"{self.root}/touched/{version}"
            touched_cells(log, new, tables.locations).write.mode("append").parquet(at)
            cells = self.spark.read.parquet(at)
        found = summarise(tables, log, cells)
        if cells is not None:
            months = [r[0] for r in cells.select(_month()).distinct().collect()]
            kept = self.store.read(record).where(F.col("business_month").isin(months))
            found = found.unionByName(kept.join(cells, CELL, "left_anti"))
        self.store.publish(version, self.store.write_version(version, found), {})

    def period(self, period: Column, days: Column | None = None) -> DataFrame:
        """One row per location and ``period``, an expression of business_date, over the chosen ``days``."""
        stored = self.store.read()
        stored = (stored if days is None else stored.where(days)).withColumn("period", period)
        merged = stored.groupBy("location_id", "period").agg(
            F.hll_union_agg("units").alias("units"), F.sum("closed_stays").alias("closed_stays"))
        # Only days with closed stays have a dwell sketch.
        dwell = (stored.where("dwell IS NOT NULL").groupBy("location_id", "period")
                 .agg(F.kll_merge_agg_double("dwell").alias("dwell")))
        return merged.join(dwell, ["location_id", "period"], "left").select(
            "location_id", "period", F.coalesce(F.hll_sketch_estimate("units"), F.lit(0)).alias("distinct_items"),
            "closed_stays", F.kll_sketch_get_quantile_double("dwell", F.lit(0.9)).alias("p90_dwell_hours"))


def _month() -> Column:
    return F.date_format("business_date", "yyyy-MM").alias("business_month")


def touched_cells(log: DataFrame, new: DataFrame, locations: DataFrame) -> DataFrame:
    """Location days whose summary new events change.

    These are the days of the events themselves and those on which a stay began that a new
    event now ends.
    """
    columns = ["event_id", "item_id", "from_location_id", "to_location_id", "scanned_at_utc"]
    moved = event_sides(new.select(*columns), locations).select(*CELL)
    same_units = distinct_events(log, *columns).join(new.select("item_id").distinct(), "item_id", "left_semi")
    linked = lead_across_buckets(same_units, ["item_id"], F.trunc(F.to_date("scanned_at_utc"), "month"),
                                 ["scanned_at_utc", "event_id"], ["event_id"], prefix="_next_")
    ended = (linked.join(new.select(F.col("event_id").alias("_next_event_id")).distinct(), "_next_event_id", "left_semi")
             .join(located(locations).select(F.col("location_id").alias("to_location_id"), "zone"), "to_location_id")
             .select(F.col("to_location_id").alias("location_id"),
                     local_date(F.col("scanned_at_utc"), F.col("zone")).alias("business_date")))
    return moved.unionByName(ended).distinct()


def summarise(tables: YardTables, log: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Daily summaries of the log, of all location days or of the given ``cells``."""
    sides = event_sides(categorized_events(log, tables.tagged_units, tables.products), tables.locations)
    if cells is not None:
        sides = sides.join(cells, CELL, "left_semi")
        arrived = event_sides(log, tables.locations).where("direction = 'In'").join(cells, CELL, "left_semi")
        log = log.join(arrived.select("item_id").distinct(), "item_id", "left_semi")
    stays = (location_stays(log, tables.locations, utc_literal(AS_OF)).where("NOT is_open")
             .withColumn("business_date", F.to_date(F.col("arrival_date_key").cast("string"), "yyyyMMdd")))
    if cells is not None:
        stays = stays.join(cells, CELL, "left_semi")
    moved = sides.groupBy(*CELL).agg(F.hll_sketch_agg("item_id", UNIT_BITS).alias("units"))
    dwelt = stays.groupBy(*CELL).agg(F.count("*").alias("closed_stays"), F.kll_sketch_agg_double(
        F.col("dwell_hours").cast("double"), DWELL_ITEMS).alias("dwell"))
    return moved.join(dwelt, CELL, "full_outer").select(
        *CELL, "units", F.coalesce("closed_stays", F.lit(0)).alias("closed_stays"), "dwell", _month())


def movement_period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct units moved and 90th percentile dwell per location and month."""
    pin_utc(spark)
    t = YardTables(spark, root)
    days = DailySummaries(spark, fresh_store(spark, "daily-summaries"))
    days.refresh(t, t.scan_events)
    return days.period(F.date_format("business_date", "yyyy-MM")).withColumnRenamed("period", "year_month")
