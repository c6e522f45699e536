"""Dashboard measures over the star-schema facts, with blank-value rules.

Each measure is an aggregate Column over one fact.  ``evaluate`` groups a
fact by any dimension columns (a slicer is just a filter applied first)
and computes the requested measures.  Empty results are blank (null):
counts of nothing and sums of nothing are null, and a ratio with a blank
or zero denominator is blank.  Measures spanning two facts (utilisation,
exception rate) aggregate each fact by the shared keys and join them
(drill-across), never joining the facts row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROCESS_TYPES = ("Dock", "Bay", "Staging", "Quarantine")


def _blank_count(cond: Column) -> Column:
    return F.nullif(F.count_if(cond), F.lit(0))


def _divide(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _in_yard() -> Column:
    return F.col("status") == "InYard"


# Current inventory fact: status, weight_tons, days_since_last_move per unit.
INVENTORY: dict[str, Callable[[], Column]] = {
    "Items In Yard": lambda: _blank_count(_in_yard()),
    "Tons On Hand": lambda: F.sum(F.when(_in_yard(), F.col("weight_tons"))),
    "Items Overdue 30d": lambda: _blank_count(_in_yard() & (F.col("days_since_last_move") >= 30)),
    "Avg Days Since Move": lambda: F.avg(F.when(_in_yard(), F.col("days_since_last_move"))),
    "Items In Transit": lambda: _blank_count(F.col("status") == "InTransit"),
}

_SCAN_PARTS = ["receipts", "check_ins", "check_outs", "moves_in", "truck_loads",
               "truck_deliveries"]

# Daily movement fact (the roll-up).
MOVEMENT: dict[str, Callable[[], Column]] = {
    "Scans": lambda: sum((F.sum(c) for c in _SCAN_PARTS[1:]), F.sum(_SCAN_PARTS[0])),
    "Receipts": lambda: F.sum("receipts"),
    "Check Outs": lambda: F.sum("check_outs"),
    "Check Ins": lambda: F.sum("check_ins"),
    "Moves": lambda: F.sum("moves_in"),
    "Truck Movements": lambda: F.sum("truck_loads") + F.sum("truck_deliveries"),
    "Inbound Tons": lambda: F.sum("inbound_tons"),
    "Outbound Tons": lambda: F.sum("outbound_tons"),
    "Net Tons": lambda: F.coalesce(F.sum("inbound_tons"), F.lit(0))
    - F.coalesce(F.sum("outbound_tons"), F.lit(0)),
}

# Deliveries fact (one row per trip, any status).
DELIVERIES: dict[str, Callable[[], Column]] = {
    "Delivery Count": lambda: F.nullif(F.count(F.lit(1)), F.lit(0)),
    "Avg Transit Minutes": lambda: F.avg("transit_minutes"),
    "Tons Delivered": lambda: F.sum("weight_tons"),
}

# Location stays fact (with location_type joined from the location dimension).
STAYS: dict[str, Callable[[], Column]] = {
    "Avg Dwell Hours": lambda: F.avg(F.when(~F.col("is_open"), F.col("dwell_hours"))),
    "Items Waiting": lambda: _blank_count(F.col("is_open")),
    "Process Dwell Hours": lambda: F.avg(F.when(
        ~F.col("is_open") & F.col("location_type").isin(*PROCESS_TYPES), F.col("dwell_hours"))),
}

# Machine hourly fact (with the machine's temp_warn_c joined).
MACHINE: dict[str, Callable[[], Column]] = {
    "Avg Temperature C": lambda: _divide(
        F.sum(F.col("avg_temperature_c") * F.col("samples")),
        F.sum(F.when(F.col("avg_temperature_c").isNotNull(), F.col("samples")))),
    "Max Temperature C": lambda: F.max("max_temperature_c"),
    "Running %": lambda: _divide(F.sum(F.col("running_pct") * F.col("samples")),
                                 F.sum("samples")) / 100.0,
    "Fault Time %": lambda: _divide(F.sum("fault_samples"), F.sum("samples")),
    "Hours Over Warning": lambda: _blank_count(
        F.coalesce(F.col("max_temperature_c"), F.lit(0))
        >= F.coalesce(F.col("temp_warn_c"), F.lit(0))),
}

# Scan exceptions fact.
EXCEPTIONS: dict[str, Callable[[], Column]] = {
    "Exception Count": lambda: F.nullif(F.count(F.lit(1)), F.lit(0)),
    "Open Exceptions": lambda: _blank_count(F.col("resolved_at_utc").isNull()),
}

FACTS = {"inventory": INVENTORY, "movement": MOVEMENT, "deliveries": DELIVERIES,
         "stays": STAYS, "machine": MACHINE, "exceptions": EXCEPTIONS}


def evaluate(fact: DataFrame, registry: dict[str, Callable[[], Column]], names: list[str],
             by: list[str] | None = None) -> DataFrame:
    """Measures ``names`` of one fact, grouped by ``by`` (one row when empty)."""
    aggs = [registry[n]().alias(n) for n in names]
    return fact.groupBy(*(by or [])).agg(*aggs)


def p90_dwell_hours(stays: DataFrame, by: list[str]) -> DataFrame:
    """P90 Dwell Hours: exact inclusive percentile of closed stays per group."""
    from .quantiles import exact_percentile
    return exact_percentile(stays.where(~F.col("is_open")), by, "dwell_hours", 0.9,
                            "P90 Dwell Hours")


def utilization(inventory: DataFrame, locations: DataFrame, by: list[str]) -> DataFrame:
    """Tons On Hand / Capacity Tons, with capacity summed over the location dimension."""
    tons = evaluate(inventory, INVENTORY, ["Tons On Hand"], by)
    cap = locations.groupBy(*by).agg(F.sum("capacity_tons").alias("Capacity Tons"))
    j = cap.join(tons, by, "full_outer") if by else cap.crossJoin(tons)
    return j.withColumn("Utilization %", _divide(F.col("Tons On Hand"), F.col("Capacity Tons")))


def exception_rate(exceptions: DataFrame, movement: DataFrame, by: list[str]) -> DataFrame:
    """Exception Count / (Scans + Exception Count), drilled across both facts."""
    exc = evaluate(exceptions, EXCEPTIONS, ["Exception Count"], by)
    scans = evaluate(movement, MOVEMENT, ["Scans"], by)
    j = exc.join(scans, by, "full_outer") if by else exc.crossJoin(scans)
    den = F.coalesce(F.col("Scans"), F.lit(0)) + F.col("Exception Count")
    return j.withColumn("Exception Rate", _divide(F.col("Exception Count"), den))
