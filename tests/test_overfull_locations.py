"""Stock far above a location's capacity: the operator gives the figure, the report still gives the row."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from builders import event, events, locations, units
from yardsight.functions.time import utc_literal
from yardsight.operators.inventory import inventory_by_location
from yardsight.plans import reports


def test_utilization_of_an_overfull_location(spark, tmp_path):
    # Made up for the test: single units of a million tons.
    heavy = units(spark).withColumn("weight_lbs", F.lit("2000000000.00").cast("decimal(12,2)"))
    log = events(spark, [event(1, 10, "Receive", None, 1, "2025-03-01 10:00:00"),
                         event(2, 11, "Receive", None, 3, "2025-03-01 10:00:00")])
    stock = {r.location_id: r for r in inventory_by_location(
        heavy, log, locations(spark), utc_literal(reports.AS_OF)).collect()}
    assert stock[1].utilization_pct == Decimal("1000000.0") and stock[3].utilization_pct == Decimal("2000000.0")
    for name, table in {"tagged_units": heavy, "scan_events": log, "locations": locations(spark)}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    report = reports.inventory_by_location(spark, str(tmp_path))
    assert dict(report.dtypes)["utilization_pct"] == "decimal(6,1)"
    rows = {r.location_id: r for r in report.collect()}
    assert len(rows) == 3 and rows[1].utilization_pct is None and rows[1].weight_tons == Decimal("1000000.00")
