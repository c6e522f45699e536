"""Audit of the yard tables against the rules of their schema.

The rules are declared once: unique columns, value lists and bounds by column, and
references by the ending of a column's name.  They are compiled to few passes over each
table: one aggregate for all rules on values, one for unique columns, and one that counts
each referenced id before it is looked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import SCHEMAS, YardTables

TABLES = ["locations", "products", "operators", "stations", "machines", "tagged_units", "trucks", "deliveries",
          "scan_events", "scan_exceptions", "gps_pings", "machine_readings", "job_runs"]

#: Unique besides each table's first column; readings have no key.
UNIQUE = {
    "locations": ["location_code"], "products": ["product_code"], "operators": ["badge_number"],
    "stations": ["station_code"], "machines": ["machine_code", "modbus_unit_id"], "tagged_units": ["tag_id"],
    "trucks": ["truck_code"], "deliveries": ["client_request_id"], "scan_events": ["client_scan_id"],
    "scan_exceptions": ["client_scan_id"],
}
WITHOUT_KEY = "machine_readings"

#: The table that lists the ids which columns with this ending refer to.
LISTED_IN = {
    "location_id": "locations", "site_id": "locations", "product_id": "products", "operator_id": "operators",
    "station_id": "stations", "item_id": "tagged_units", "delivery_id": "deliveries", "truck_id": "trucks",
}

#: Values a column may hold.
ALLOWED = {
    ("locations", "location_type"): ["Rack", "Laydown", "Bay", "Dock", "Staging", "Quarantine"],
    ("operators", "role"): ["Operator", "Supervisor", "Driver"],
    ("stations", "device_type"): ["Handheld", "FixedReader", "Kiosk"],
    ("products", "category"): ["Pipe", "Casing", "Tubing", "Plate", "Beam", "Bar"],
    ("machines", "machine_type"): ["Crane", "Saw", "CoatingOven", "Threader"],
    ("deliveries", "status"): ["InTransit", "Delivered"],
    ("scan_events", "event_type"): ["Receive", "CheckIn", "CheckOut", "Move", "LoadTruck", "Deliver"],
    ("scan_exceptions", "exception_type"): ["UnknownTag", "UnknownLocation", "UnknownOperator", "UnknownStation",
                                            "UnknownProduct", "InvalidState", "DuplicateTag", "ClockSkew", "WrongSite"],
    ("machine_readings", "status_code"): [0, 1, 2, 3, 4],
    ("job_runs", "status"): ["Running", "Succeeded", "Failed"],
}
POSITIVE = {"products": ["nominal_length_ft", "weight_lbs_per_ft"],
            "tagged_units": ["pieces", "total_length_ft", "weight_lbs"]}
RANGE = {"latitude": (-90, 90), "longitude": (-180, 180), "heading_deg": (0, 359)}


def _compared(table: str, column: str) -> Column:
    """Text compares without case and outer spaces."""
    text = isinstance(SCHEMAS[table][column].dataType, T.StringType)
    return F.upper(F.trim(column)) if text else F.col(column)


def value_rules(table: str) -> dict[tuple[str, str], Column]:
    """By column and rule, whether a row breaks it; null passes."""
    broken: dict[tuple[str, str], Column] = {}
    for (at, column), values in ALLOWED.items():
        if at == table:
            listed = [v.upper() if isinstance(v, str) else v for v in values]
            broken[column, "allowed"] = ~_compared(table, column).isin(listed)
    for column in POSITIVE.get(table, []):
        broken[column, "positive"] = F.col(column) <= 0
    if table == "gps_pings":
        for column, (low, high) in RANGE.items():
            # NaN is above every number.
            broken[column, "range"] = ~F.col(column).between(low, high)
    if table == "deliveries":
        broken["to_site_id", "different"] = F.col("to_site_id") == F.col("from_site_id")
    return broken


def rows_with_bad_values(tables: YardTables, table: str) -> DataFrame:
    """The stored rows that break a rule on values, each with the ``broken_rules`` as "column rule"."""
    names = F.array(*[F.when(b, f"{c} {r}") for (c, r), b in value_rules(table).items()])
    return (tables.table(table).withColumn("broken_rules", F.array_compact(names))
            .where(F.size("broken_rules") > 0))


def references(table: str) -> dict[str, str]:
    """Columns of a table that refer to ids of another, with the ending that says which."""
    return {c: ending for c in SCHEMAS[table].fieldNames() for ending, listed in LISTED_IN.items()
            if c.endswith(ending) and listed != table}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _long(counts: DataFrame, rules: dict[tuple[str, str], str]) -> DataFrame:
    """One row per rule from a single row of counts."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                                 F.coalesce(F.col(name), F.lit(0)).cast("long").alias("violations"))
                        for (c, r), name in rules.items()])
    return counts.select(F.inline(entries))


def schema_audit(tables: YardTables) -> DataFrame:
    """Stored rows that break each rule: table_name, column_name, rule, violations (also 0)."""
    found = []
    for table in TABLES:
        rows = tables.table(table)
        unique = [] if table == WITHOUT_KEY else [SCHEMAS[table].fieldNames()[0], *UNIQUE.get(table, [])]
        if unique:
            counts = rows.agg(*[(F.count(c) - F.count_distinct(_compared(table, c))).alias(c) for c in unique])
            found.append(_long(counts, {(c, "unique"): c for c in unique}).withColumn("table_name", F.lit(table)))
        broken = value_rules(table)
        if broken:
            counts = rows.agg(*[F.count_if(b).alias(f"{c}_{r}") for (c, r), b in broken.items()])
            found.append(_long(counts, {k: "_".join(k) for k in broken}).withColumn("table_name", F.lit(table)))
    active = (tables.deliveries.where("upper(trim(status)) = 'INTRANSIT'")
              .agg((F.count("truck_id") - F.count_distinct("truck_id")).alias("n")))
    found.append(_long(active, {("truck_id", "one_active"): "n"}).withColumn("table_name", F.lit("deliveries")))
    return _union([*found, _missing_references(tables)]).select("table_name", "column_name", "rule", "violations")


def _missing_references(tables: YardTables) -> DataFrame:
    text = lambda column: F.col(column).cast("string")
    named = lambda table, column: F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"))
    used, checked = [], []
    for table in TABLES:
        columns = references(table)
        checked += [(table, c) for c in columns]
        if columns:
            ids = F.array(*[F.struct(named(table, c).alias("at"), F.lit(ending).alias("kind"), text(c).alias("id"))
                            for c, ending in columns.items()])
            used.append(tables.table(table).select(F.inline(ids)))
    code = F.upper(F.trim("machine_code"))
    used.append(tables.machine_readings.select(named("machine_readings", "machine_code").alias("at"),
                                               F.lit("machine_code").alias("kind"), code.alias("id")))
    checked += [("machine_readings", "machine_code"), ("deliveries", "item_ids")]
    # Each id is counted before it is looked up, so a frequent one is a single row.
    counted = _union(used).where("id IS NOT NULL").groupBy("at", "kind", "id").agg(F.count("*").alias("n"))
    listed = _union([tables.table(table).select(F.lit(ending).alias("kind"), text(ending).alias("id"))
                     for ending, table in LISTED_IN.items()]
                    + [tables.machines.select(F.lit("machine_code").alias("kind"), code.alias("id"))]).distinct()
    absent = counted.join(listed, ["kind", "id"], "left_anti").select("at.*", "n")
    loads = (tables.deliveries.select(F.monotonically_increasing_id().alias("row"), F.explode("item_ids").alias("item_id"))
             .where("item_id IS NOT NULL").join(tables.tagged_units.select("item_id"), "item_id", "left_anti")
             .agg(F.count_distinct("row").alias("n")).select(named("deliveries", "item_ids").alias("at"), "n"))
    rules = tables.spark.createDataFrame(checked, "table_name string, column_name string")
    sums = absent.unionByName(loads.select("at.*", "n")).groupBy("table_name", "column_name").agg(F.sum("n").alias("n"))
    return rules.join(sums, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.lit("reference").alias("rule"), F.coalesce("n", F.lit(0)).alias("violations"))
