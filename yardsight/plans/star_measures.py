"""Dashboard measures cut by attributes of the dimensions, as a slicer or a matrix shows them.

A cut reaches a fact along the relationships between the published tables, machine hours
for example reach a site through their machine.  A fact without such a path ignores the
cut: its figures are the same for every member.  Facts whose key has no match belong to
the blank member, so totals always cover all rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import date_key
from ..functions.units import ratio
from ..operators import measures as M
from ..operators.quantiles import exact_percentile
from ..session import fresh_store
from .star_schema import RELATIONSHIPS, model_tables, publish

ALL = "ALL"
SITE_AND_MONTH = {"site_code": ("location", "site_code"), "year_month": ("date", "year_month")}

# Column of the result: measure, per fact.
COLUMNS = {
    "location": {"capacity_tons": lambda: F.sum("capacity_tons")},
    "inventory": {
        "items_in_yard": M.INVENTORY["Items In Yard"],
        "tons_on_hand": M.INVENTORY["Tons On Hand"],
        "items_overdue_30d": M.INVENTORY["Items Overdue 30d"],
        "avg_days_since_move": M.INVENTORY["Avg Days Since Move"],
        "items_in_transit": M.INVENTORY["Items In Transit"]},
    "movement": {
        "scans": M.MOVEMENT["Scans"],
        "receipts": M.MOVEMENT["Receipts"],
        "check_outs": M.MOVEMENT["Check Outs"],
        "check_ins": M.MOVEMENT["Check Ins"],
        "moves": M.MOVEMENT["Moves"],
        "truck_movements": M.MOVEMENT["Truck Movements"],
        "inbound_tons": M.MOVEMENT["Inbound Tons"],
        "outbound_tons": M.MOVEMENT["Outbound Tons"]},
    "delivery": {
        "delivery_count": M.DELIVERIES["Delivery Count"],
        "avg_transit_minutes": M.DELIVERIES["Avg Transit Minutes"],
        "tons_delivered": M.DELIVERIES["Tons Delivered"]},
    "stay": {
        "avg_dwell_hours": M.STAYS["Avg Dwell Hours"],
        "items_waiting": M.STAYS["Items Waiting"],
        "process_dwell_hours": M.STAYS["Process Dwell Hours"]},
    "machine_hour": {
        "avg_temperature_c": M.MACHINE["Avg Temperature C"],
        "max_temperature_c": M.MACHINE["Max Temperature C"],
        "running_share": M.MACHINE["Running %"],
        "fault_share": M.MACHINE["Fault Time %"],
        "hours_over_warning": M.MACHINE["Hours Over Warning"]},
    "exception": {
        "exceptions": M.EXCEPTIONS["Exception Count"],
        "open_exceptions": M.EXCEPTIONS["Open Exceptions"]},
}
# Attributes of other tables that a fact's measures read.
LOOKUPS = {"stay": {"location_type": ("location", "location_type")},
           "machine_hour": {"temp_warn_c": ("machine", "temp_warn_c")}}


def path(from_table: str, to_table: str) -> list[tuple[str, str, str]] | None:
    """Steps (key, next table, its key) of the shortest way along the relationships, if any."""
    ways = [(from_table, [])]
    for at, steps in ways:
        if at == to_table:
            return steps
        ways += [(to, [*steps, (key, to, to_key)]) for table, key, to, to_key in RELATIONSHIPS if table == at]
    return None


def with_related(tables: dict[str, DataFrame], fact: str,
                 attributes: dict[str, tuple[str, str]]) -> tuple[DataFrame, list[str]]:
    """The fact with those attributes of other tables that it is related to, and their names."""
    rows, found = tables[fact], []
    for name, (dimension, attribute) in attributes.items():
        steps = path(fact, dimension)
        if steps is None:
            continue
        found.append(name)
        wanted = [key for key, _, _ in steps] + [attribute]
        rows = rows.withColumn(name, F.col(wanted[0]))
        for (_, table, key), column in zip(steps, wanted[1:]):
            known = tables[table].select(F.col(key).alias(name), F.col(column).alias("_related"))
            rows = rows.join(known, name, "left").drop(name).withColumnRenamed("_related", name)
    return rows, found


def _members(name: str) -> Column:
    return F.explode(F.array(F.col(name).cast("string"), F.lit(ALL))).alias(name)


def with_totals(rows: DataFrame, cuts: list[str]) -> DataFrame:
    """Every row once for each member that it counts for: its own and the total, per cut."""
    for cut in cuts:
        rows = rows.select(*(c for c in rows.columns if c != cut), _members(cut))
    return rows


def attach(cells: DataFrame, figures: DataFrame, cuts: list[str]) -> DataFrame:
    """Adds figures to the cells with the same members; blank members match each other."""
    renamed = figures.withColumnsRenamed({c: f"_{c}" for c in cuts})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cuts], F.lit(True))
    return cells.join(renamed, same, "left").drop(*(f"_{c}" for c in cuts))


def scan_trend(tables: dict[str, DataFrame]) -> DataFrame:
    """Per site and month: scans of the week before each date, and mean scans of the last 7 dates.

    Each calendar date is listed with the months that it counts for, in either way; scans per
    site and date are then joined to that list.
    """
    dates = with_totals(tables["date"].select("date", "year_month"), ["year_month"])
    last = dates.groupBy("year_month").agg(F.max("date").alias("date"))
    uses = (dates.select("year_month", F.date_sub("date", 7).alias("date"), F.lit(False).alias("is_recent"))
            .unionByName(last.select("year_month", F.explode(F.sequence(F.date_sub("date", 6), "date")).alias("date"),
                                     F.lit(True).alias("is_recent"))))
    moved, _ = with_related(tables, "movement", {"site_code": SITE_AND_MONTH["site_code"]})
    daily = (with_totals(moved.groupBy("site_code", "date_key").agg(M.MOVEMENT["Scans"]().alias("scans")), ["site_code"])
             .groupBy("site_code", "date_key").agg(F.sum("scans").alias("scans")))
    used = daily.join(uses.withColumn("date_key", date_key(F.col("date"))), "date_key")
    return used.groupBy("site_code", "year_month").agg(
        F.sum(F.when(~F.col("is_recent"), F.col("scans"))).alias("prior_scans"),
        F.avg(F.when(F.col("is_recent") & (F.col("scans") > 0), F.col("scans"))).alias("scans_7day_avg"))


def measures_by(tables: dict[str, DataFrame], cuts: dict[str, tuple[str, str]]) -> DataFrame:
    """The measures of all facts for every combination of members, blank and total included.

    ``cuts`` names the table and attribute behind each column to cut by.
    """
    names = {f"by_{cut}": cut for cut in cuts}      # apart from the facts' own columns
    cuts = {by: cuts[cut] for by, cut in names.items()}
    cells = None
    for cut, (dimension, attribute) in cuts.items():
        known = tables[dimension].select(F.col(attribute).cast("string").alias(cut))
        added = known.sparkSession.createDataFrame([(None,), (ALL,)], f"{cut} string")
        members = known.unionByName(added).distinct()
        # Few rows: one per member of each attribute.
        cells = members if cells is None else cells.crossJoin(members)
    for fact, columns in COLUMNS.items():
        rows, found = with_related(tables, fact, cuts | LOOKUPS.get(fact, {}))
        related = [c for c in found if c in cuts]
        if fact == "stay":
            p90 = exact_percentile(with_totals(rows.where(~F.col("is_open")), related), related, "dwell_hours", 0.9,
                                   "p90_dwell_hours")
            cells = attach(cells, p90, related)
            rows = rows.withColumn("dwell_hours", F.col("dwell_hours").cast("double"))
        figures = with_totals(rows, related).groupBy(*related).agg(*(m().alias(c) for c, m in columns.items()))
        cells = attach(cells, figures, related)
    scans = F.coalesce("scans", F.lit(0))
    return (cells.withColumnsRenamed(names)
            .withColumn("utilization", ratio(F.col("tons_on_hand"), F.col("capacity_tons")))
            .withColumn("net_tons", F.col("inbound_tons") - F.col("outbound_tons"))
            .withColumn("exception_rate", ratio(F.col("exceptions"), scans + F.col("exceptions"))))


def measures_by_site_month(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All dashboard measures by site and month, with totals.

    The tables are published under ``store`` first, so each fact is derived from the logs once.
    """
    model = {name: table for name, table in model_tables(spark, root).items() if name not in ("ping", "product")}
    tables = publish(spark, model, store or fresh_store(spark, "star-measures"))
    cells = attach(measures_by(tables, SITE_AND_MONTH), scan_trend(tables), list(SITE_AND_MONTH))
    change = ratio(F.coalesce("scans", F.lit(0)) - F.col("prior_scans"), F.col("prior_scans"))
    return cells.withColumn("scans_vs_prior_week", change).select(
        "site_code", "year_month", "items_in_yard", "tons_on_hand", "capacity_tons", "utilization",
        "items_overdue_30d", "avg_days_since_move", "items_in_transit", "scans", "receipts", "check_outs",
        "check_ins", "moves", "truck_movements", "inbound_tons", "outbound_tons", "net_tons", "scans_7day_avg",
        "scans_vs_prior_week", "delivery_count", "avg_transit_minutes", "tons_delivered", "avg_dwell_hours",
        "p90_dwell_hours", "items_waiting", "process_dwell_hours", "avg_temperature_c", "max_temperature_c",
        "running_share", "fault_share", "hours_over_warning", "exceptions", "open_exceptions", "exception_rate")
