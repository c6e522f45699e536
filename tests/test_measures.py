"""Dashboard measures agree with the named reports and follow blank rules."""

from __future__ import annotations

from conftest import sf_dir
from yardsight.functions.time import utc_literal
from yardsight.operators import measures as M
from yardsight.operators.inventory import unit_snapshot
from yardsight.plans import reports
from yardsight.sources.tables import YardTables


def test_inventory_measures_match_overview_cards(spark):
    root = sf_dir("sf0.001")
    t = YardTables(spark, root)
    snap = unit_snapshot(t.tagged_units, t.scan_events, utc_literal(reports.AS_OF))
    got = M.evaluate(snap, M.INVENTORY, list(M.INVENTORY)).first()
    cards = reports.yard_overview_cards(spark, root).first()
    assert got["Items In Yard"] == cards.items_in_yard
    assert got["Tons On Hand"] == cards.tons_on_hand
    assert got["Items In Transit"] == (cards.items_in_transit or None)
    util = M.utilization(snap, t.locations, []).first()
    assert abs(util["Utilization %"] - cards.utilization) < 1e-12


def test_blank_rules(spark):
    empty = spark.createDataFrame([], "status string, weight_tons decimal(12,3), "
                                      "days_since_last_move int")
    got = M.evaluate(empty, M.INVENTORY, ["Items In Yard", "Tons On Hand"]).first()
    assert got["Items In Yard"] is None and got["Tons On Hand"] is None


def test_exception_rate_by_site(spark):
    root = sf_dir("sf0.001")
    t = YardTables(spark, root)
    sites = t.locations.select("location_id", "site_code")
    exc = t.scan_exceptions.join(sites, "location_id")
    mov = reports.daily_movement_rollup(spark, root).join(sites, "location_id")
    rows = M.exception_rate(exc, mov, ["site_code"]).collect()
    assert rows and all(r["Exception Rate"] is None or 0 <= r["Exception Rate"] <= 1 for r in rows)
    assert {r.site_code for r in rows} <= {r.site_code for r in sites.collect()}
