"""Daily inventory movement roll-up: business day x location x product category.

Each accepted event contributes an Out side at its from-location and an
In side at its to-location.  The roll-up counts sides per event type,
sums tonnage per direction and counts distinct units and operators per
cell.  The cell key never includes a unit, so the hot receiving dock only
concentrates rows per day.  Units hardly repeat within a cell, so counting
them before the shuffle would hold nearly every row in memory and save
none; whole cells are dealt to tasks of bounded size first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.units import lbs_to_tons
from .scanlog import distinct_events, event_sides, unit_categories

CELL_KEY = ["business_date", "location_id", "product_category"]

# Scans whose cells one task aggregates, on average; takes some 200 MB.
SCANS_PER_TASK = 100_000

# Columns counted per side: (output column, direction, event type).
SIDE_COUNTS = [
    ("receipts", "In", "Receive"),
    ("check_ins", "In", "CheckIn"),
    ("check_outs", "Out", "CheckOut"),
    ("moves_in", "In", "Move"),
    ("moves_out", "Out", "Move"),
    ("truck_loads", "Out", "LoadTruck"),
    ("truck_deliveries", "In", "Deliver"),
]

ROLLUP_COLUMNS = CELL_KEY + [c for c, _, _ in SIDE_COUNTS] + [
    "inbound_events", "outbound_events", "inbound_tons", "outbound_tons",
    "distinct_items", "distinct_operators", "first_scan_at_utc", "last_scan_at_utc"]

_EVENT_COLS = ("event_id", "item_id", "event_type", "from_location_id", "to_location_id",
               "operator_id", "weight_lbs", "scanned_at_utc")


def categorized_events(scan_events: DataFrame, tagged_units: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Distinct events with the product category of their unit.

    Copies are removed first, hashed on all columns.  The join on item_id then
    stands alone, so adaptive execution can split a unit with much of the log.
    """
    ev = distinct_events(scan_events, *_EVENT_COLS)
    return ev.join(unit_categories(tagged_units, products), "item_id", "inner")


def aggregate_sides(sides: DataFrame, scans: int) -> DataFrame:
    """Roll sides up to cells (the aggregation the full and incremental builds share).

    ``scans`` is about how many scans the sides come from; the number of tasks follows it.
    """
    tasks = max(sides.sparkSession.sparkContext.defaultParallelism, math.ceil(scans / SCANS_PER_TASK))
    d, t = F.col("direction"), F.col("event_type")
    aggs = [F.count_if((d == dir_) & (t == et)).cast("int").alias(name)
            for name, dir_, et in SIDE_COUNTS]
    aggs += [
        F.count_if(d == "In").cast("int").alias("inbound_events"),
        F.count_if(d == "Out").cast("int").alias("outbound_events"),
        F.sum(F.when(d == "In", F.col("weight_lbs"))).alias("_in_lbs"),
        F.sum(F.when(d == "Out", F.col("weight_lbs"))).alias("_out_lbs"),
        # Of one cell on one day, so these sets stay small.
        F.size(F.collect_set("item_id")).alias("distinct_items"),
        F.size(F.collect_set("operator_id")).alias("distinct_operators"),
        F.min("scanned_at_utc").alias("first_scan_at_utc"),
        F.max("scanned_at_utc").alias("last_scan_at_utc"),
    ]
    out = sides.repartition(tasks, *CELL_KEY).groupBy(*CELL_KEY).agg(*aggs)
    out = (out.withColumn("inbound_tons", F.coalesce(lbs_to_tons(F.col("_in_lbs"), 3),
                                                     F.lit(0).cast("decimal(12,3)")))
           .withColumn("outbound_tons", F.coalesce(lbs_to_tons(F.col("_out_lbs"), 3),
                                                   F.lit(0).cast("decimal(12,3)"))))
    return out.select(*ROLLUP_COLUMNS)


def daily_movement(scan_events: DataFrame, tagged_units: DataFrame, products: DataFrame,
                   locations: DataFrame) -> DataFrame:
    """Full rebuild of the roll-up from the whole log."""
    sides = event_sides(categorized_events(scan_events, tagged_units, products), locations)
    return aggregate_sides(sides, scan_events.count())


def daily_scans(rollup: DataFrame) -> DataFrame:
    """Per business day: summed movement columns and total scans (all cells)."""
    cols = ["receipts", "check_ins", "check_outs", "moves_in", "truck_loads", "truck_deliveries"]
    day = rollup.groupBy("business_date").agg(
        *[F.sum(c).alias(c) for c in cols],
        F.sum("inbound_tons").alias("inbound_tons"),
        F.sum("outbound_tons").alias("outbound_tons"))
    scans = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
    return day.withColumn("scans", scans)


def daily_throughput(days: DataFrame, daily: DataFrame) -> DataFrame:
    """Every calendar day of ``days`` with its movement totals, zero when none."""
    d = days.select(F.col("date").alias("business_date")).join(daily, "business_date", "left")
    z = F.lit(0)
    zt = F.lit(0).cast("decimal(22,3)")
    cnt = {"receipts": "receipts", "check_ins": "check_ins", "check_outs": "check_outs",
           "moves": "moves_in", "truck_loads": "truck_loads",
           "truck_deliveries": "truck_deliveries"}
    cols = [F.coalesce(F.col(src), z).cast("long").alias(name) for name, src in cnt.items()]
    dow = F.dayofweek("business_date")
    return d.select(
        "business_date", *cols,
        F.coalesce(F.col("scans"), z).cast("long").alias("scans"),
        F.coalesce(F.col("inbound_tons"), zt).cast("decimal(22,3)").alias("inbound_tons"),
        F.coalesce(F.col("outbound_tons"), zt).cast("decimal(22,3)").alias("outbound_tons"),
        dow.isin(1, 7).alias("is_weekend")).orderBy("business_date")


def throughput_totals(throughput: DataFrame) -> DataFrame:
    """The report's totals row: sums of the count and ton columns."""
    cols = ["receipts", "check_ins", "check_outs", "moves", "truck_loads", "truck_deliveries",
            "scans", "inbound_tons", "outbound_tons"]
    return throughput.agg(*[F.sum(c).alias(c) for c in cols])


def throughput_kpis(throughput: DataFrame) -> DataFrame:
    return throughput.agg(
        F.sum("scans").cast("long").alias("total_scans"),
        F.avg(F.when(~F.col("is_weekend"), F.col("scans").cast("double")))
         .alias("avg_weekday_scans"),
        F.sum("inbound_tons").cast("decimal(22,3)").alias("inbound_tons"),
        F.sum("outbound_tons").cast("decimal(22,3)").alias("outbound_tons"))


def movements_by_type(daily: DataFrame) -> DataFrame:
    return daily.select(
        "business_date", F.col("receipts").cast("long"), F.col("check_ins").cast("long"),
        F.col("check_outs").cast("long"), F.col("moves_in").cast("long").alias("moves"),
        (F.col("truck_loads") + F.col("truck_deliveries")).cast("long").alias("truck_movements")
    ).orderBy("business_date")


def scans_trend_7day(daily: DataFrame) -> DataFrame:
    """Scans per calendar day between the first and last active day, with a 7-day mean.

    Each day's scans are sent to the seven dates whose trailing window holds
    them and averaged there: a plain aggregation, with no window that would
    pull the whole series into one partition.
    """
    bounds = daily.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("business_date"), "hi")
    spread = daily.select(
        F.explode(F.sequence(F.col("business_date"), F.date_add("business_date", 6)))
        .alias("business_date"), F.col("scans").cast("double").alias("s"))
    avg7 = spread.groupBy("business_date").agg(F.avg("s").alias("scans_7day_avg"))
    return (days.join(daily.select("business_date", "scans"), "business_date", "left")
            .join(avg7, "business_date", "left")
            .select("business_date", F.col("scans").cast("long").alias("scans"),
                    "scans_7day_avg")
            .orderBy("business_date"))


def scans_vs_prior_week(daily: DataFrame) -> DataFrame:
    cur = daily.select("business_date", F.col("scans").cast("long").alias("scans"))
    prior = cur.select((F.col("business_date") + 7).alias("business_date"),
                       F.col("scans").alias("prior_week_scans"))
    j = cur.join(prior, "business_date", "left")
    change = F.when(F.col("prior_week_scans") != 0,
                    (F.col("scans") - F.col("prior_week_scans")) / F.col("prior_week_scans"))
    return j.select("business_date", "scans", "prior_week_scans",
                    change.cast("double").alias("change")).orderBy("business_date")


def tons_by_category(rollup: DataFrame) -> DataFrame:
    agg = rollup.groupBy("product_category").agg(
        F.sum("inbound_tons").cast("decimal(22,3)").alias("inbound_tons"),
        F.sum("outbound_tons").cast("decimal(22,3)").alias("outbound_tons"))
    return agg.withColumn("net_tons", (F.col("inbound_tons") - F.col("outbound_tons"))
                          .cast("decimal(23,3)"))
