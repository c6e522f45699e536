"""What waits at a machine's location while the machine is down.

Units at a location and faults of its machine both grow with the yard, so they are never
paired: arrivals, departures and fault starts form one timeline per machine.  A running
balance gives the units present when a fault starts, and every later arrival or departure
belongs to the one fault that it falls into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.units import exact_tons
from .ordered import lag_across_buckets

# Order of what happens at the same time: who leaves as a fault starts doesn't wait, who comes does.
LEAVES, BREAKS, COMES = 0, 1, 2
MICROS_PER_HOUR = 3_600_000_000


def _timeline(streaks: DataFrame, stays: DataFrame, machines: DataFrame, tagged_units: DataFrame) -> DataFrame:
    """Arrivals, departures and fault starts per machine, with their change of the balance."""
    places = machines.select("machine_id", "location_id")
    visits = lag_across_buckets(
        stays.join(places, "location_id", "left_semi")
        .select("event_id", "item_id", "location_id", "arrived_at_utc", "departed_at_utc"),
        ["item_id", "location_id"], F.trunc(F.to_date("arrived_at_utc"), "month"),
        ["arrived_at_utc", "event_id"], ["departed_at_utc"], prefix="earlier_")
    visits = (visits.join(tagged_units.select("item_id", F.col("weight_lbs").alias("unit_lbs")), "item_id", "left")
              .withColumn("unit_lbs", F.coalesce("unit_lbs", F.lit(0)).cast("decimal(12,2)"))
              # A stay without length never adds to the balance.
              .withColumn("lasts", (~F.col("departed_at_utc").eqNullSafe(F.col("arrived_at_utc"))).cast("long"))
              .join(places, "location_id"))
    steps = F.array(*(F.struct(F.col(at).alias("at"), F.lit(step).alias("step"), (F.col("lasts") * sign).alias("change"))
                      for at, step, sign in (("arrived_at_utc", COMES, 1), ("departed_at_utc", LEAVES, -1))))
    moves = visits.select("machine_id", "departed_at_utc", "earlier_departed_at_utc", "unit_lbs",
                          F.explode(steps).alias("s")).select("*", "s.*").drop("s").where(F.col("at").isNotNull())
    starts = streaks.select("machine_id", F.col("started_at_utc").alias("at"), F.lit(BREAKS).alias("step"),
                            F.lit(0).cast("long").alias("change"),
                            F.struct("started_at_utc", "ended_at_utc").alias("fault"))
    return moves.unionByName(starts, allowMissingColumns=True)


def _with_balance(timeline: DataFrame) -> DataFrame:
    """Adds the units and pounds present at each step and the newest fault up to it.

    Days are summed apart, and each day then starts from the balance of the days before.
    """
    lbs = F.coalesce(F.col("unit_lbs") * F.col("change"), F.lit(0)).cast("decimal(22,2)")
    steps = timeline.withColumn("day", F.to_date("at")).withColumn("lbs", lbs)
    so_far = (Window.partitionBy("machine_id", "day").orderBy("at", "step")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = (steps.withColumn("present", F.sum("change").over(so_far))
              .withColumn("present_lbs", F.sum("lbs").over(so_far))
              .withColumn("newest", F.last("fault", ignorenulls=True).over(so_far)))
    before = Window.partitionBy("machine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (within.groupBy("machine_id", "day")
            .agg(F.sum("change").alias("n"), F.sum("lbs").alias("w"), F.max("fault").alias("last_fault"))
            .select("machine_id", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n"),
                    F.coalesce(F.sum("w").over(before), F.lit(0)).alias("w"),
                    F.last("last_fault", ignorenulls=True).over(before).alias("carried")))
    return (within.join(days, ["machine_id", "day"])
            .withColumn("present", F.col("present") + F.col("n"))
            .withColumn("present_lbs", F.col("present_lbs") + F.col("w"))
            .withColumn("fault", F.coalesce("newest", "carried")))


def fault_queue(streaks: DataFrame, stays: DataFrame, machines: DataFrame, tagged_units: DataFrame) -> DataFrame:
    """Units, tons and unit hours that wait at the machine's location during each fault.

    A unit that leaves and comes back during one fault counts once, with the hours of both stays.
    """
    began, ended = F.col("fault.started_at_utc"), F.col("fault.ended_at_utc")
    rows = _with_balance(_timeline(streaks, stays, machines, tagged_units)).where(
        (F.col("step") == BREAKS) | (F.col("at") < ended))

    def micros(a, b):
        return (F.unix_micros(b) - F.unix_micros(a)).cast("decimal(20,0)")

    stays_on = F.coalesce(F.col("departed_at_utc") > began, F.lit(True))
    is_new = stays_on & F.coalesce(F.col("earlier_departed_at_utc") <= began, F.lit(True))
    breaks, comes = F.col("step") == BREAKS, F.col("step") == COMES
    waiting = rows.groupBy("machine_id", began.alias("started_at_utc"), ended.alias("ended_at_utc")).agg(
        F.sum(F.when(breaks, F.col("present")).when(comes & is_new, 1).otherwise(0)).alias("units"),
        F.sum(F.when(breaks, F.col("present_lbs")).when(comes & is_new, F.col("unit_lbs")).otherwise(0)).alias("lbs"),
        # All present wait to the end, those who come wait from then on, those who leave don't wait on.
        F.sum(F.when(breaks, F.col("present").cast("decimal(12,0)") * micros(began, ended))
              .when(comes & stays_on, micros(F.col("at"), ended))
              .when(~comes, -micros(F.col("at"), ended)).otherwise(0)).alias("micros"))
    return waiting.join(machines.select("machine_id", "location_id"), "machine_id").select(
        "machine_id", "started_at_utc", "ended_at_utc", "location_id", F.col("units").cast("long").alias("units"),
        exact_tons(F.col("lbs")).alias("tons"), (F.col("micros").cast("double") / MICROS_PER_HOUR).alias("unit_hours"))
