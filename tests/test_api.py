"""Library views, lookups and write helpers on the smallest table set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import sf_dir
from yardsight.functions.labels import truck_card_text
from yardsight.operators import calendar, lookups
from yardsight.plans import reports
from yardsight.plans.incremental import write_rollup
from yardsight.session import fresh_store
from yardsight.sources.tables import YardTables


def test_views_and_lookups(spark):
    root = sf_dir("sf0.001")
    t = YardTables(spark, root)
    n_locs = t.locations.count()
    assert lookups.dim_location(t.locations).count() == n_locs
    assert lookups.dim_product(t.products).count() == t.products.count()
    assert lookups.dim_machine(t.machines, t.locations).count() == t.machines.count()
    act = lookups.active_locations(t.locations, "brw").collect()
    assert act and all(r.site_code == "BRW" for r in act)
    assert [r.product_code for r in lookups.product_catalog(t.products).collect()] == sorted(
        r.product_code for r in t.products.collect())
    details = reports.item_details(spark, root)
    some = details.where("status = 'InYard'").orderBy("item_id").first()
    assert lookups.item_by_tag(details, " " + some.tag_id.lower()).first().item_id == some.item_id
    inv = reports.current_inventory(spark, root)
    here = lookups.items_at_location(inv, int(
        inv.where("status = 'InYard'").orderBy("item_id").first().location_id)).collect()
    days = [r.days_since_last_move for r in here]
    assert days == sorted(days, reverse=True)
    v = lookups.scan_exceptions_view(t.scan_exceptions)
    assert v.where("is_resolved = (resolved_at_utc is not null)").count() == v.count()
    pings = reports.gps_ping_ingest(spark, root)
    assert lookups.gps_pings_view(pings).where("date_key is null").count() == 0
    fleet = reports.fleet_status(spark, root)
    placed = lookups.map_trucks(fleet, t.locations).collect()
    assert all(r.x is not None and r.y is not None for r in placed)
    cards = fleet.select(truck_card_text(F.col("on_delivery"), F.col("from_site_code"),
                                         F.col("to_site_code")).alias("c")).collect()
    assert all(c.c == "Idle" or c.c.startswith("OnDelivery ") for c in cards)


def test_calendar_extension_and_rollup_write(spark):
    cal = calendar.calendar_attributes(calendar.date_range(spark, "2025-01-01", "2025-01-10"))
    more = calendar.calendar_attributes(calendar.date_range(spark, "2025-01-05", "2025-01-15"))
    assert calendar.extend_calendar(cal, more).count() == 5
    assert calendar.date_range(spark, "2025-02-01", "2025-01-01").count() == 0
    root = sf_dir("sf0.001")
    path = fresh_store(spark, "rollup-write")
    roll = reports.daily_movement_rollup(spark, root)
    write_rollup(roll, path, 7, dt.datetime(2025, 7, 8, tzinfo=dt.timezone.utc))
    back = spark.read.parquet(path)
    assert back.count() == roll.count()
    assert back.where("loaded_by_run_id = 7").count() == roll.count()
    assert back.select(F.max("loaded_at_utc")).first()[0] is not None


def test_recent_runs_orders_newest_first(spark):
    runs = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1, 0, 1)),
         (2, dt.datetime(2025, 1, 1, 0, 15), dt.datetime(2025, 1, 1, 0, 15, 30))],
        "run_id long, started_at timestamp, ended_at timestamp")
    got = [(r.run_id, r.duration_ms) for r in lookups.recent_runs(runs, 5).collect()]
    assert got == [(2, 30000), (1, 60000)]
