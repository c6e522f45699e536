"""Period figures from daily sketches against exact ones, and after late scans."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from conftest import sf_dir
from yardsight.operators.movement import categorized_events
from yardsight.operators.scanlog import event_sides
from yardsight.plans import reports
from yardsight.plans.period_summary import DailySummaries, movement_period_summary
from yardsight.session import fresh_store
from yardsight.sources.tables import YardTables


def check(found, t, root, spark, days="true"):
    """Compares rows by (location, month) with exact counts and ranks."""
    sides = event_sides(categorized_events(t.scan_events, t.tagged_units, t.products), t.locations).where(days)
    month = F.date_format("business_date", "yyyy-MM")
    moved = {(r[0], r[1]): r[2] for r in sides.groupBy("location_id", month).agg(F.count_distinct("item_id")).collect()}
    stays = (reports.location_stays(spark, root).where("NOT is_open")
             .withColumn("business_date", F.to_date(F.col("arrival_date_key").cast("string"), "yyyyMMdd")).where(days))
    dwell = defaultdict(list)
    for r in stays.select("location_id", month, F.col("dwell_hours").cast("double")).collect():
        dwell[r[0], r[1]].append(r[2])
    rows = {(r[0], r[1]): r for r in found.collect()}
    assert set(rows) == set(moved) | set(dwell) and len(rows) > 100
    for key, (*_, distinct, closed, p90) in rows.items():
        exact, hours = moved.get(key, 0), sorted(dwell[key])
        assert abs(distinct - exact) <= 0.1 * exact and closed == len(hours)
        if not hours:
            assert p90 is None
            continue
        slack = 0.02 * len(hours) + 1
        ranks = [n for n, h in enumerate(hours, 1) if h == p90]
        assert any(abs(n - 0.9 * len(hours)) <= slack for n in ranks), (key, p90)


def test_months(spark):
    for folder in ("sf0.001", "odd"):
        check(movement_period_summary(spark, sf_dir(folder)), YardTables(spark, sf_dir(folder)), sf_dir(folder), spark)


def test_late_scans_replace_their_days_only(spark):
    root = sf_dir("odd")
    t = YardTables(spark, root)
    days = DailySummaries(spark, fresh_store(spark, "summaries-test"))
    arrived = F.col("received_at_utc") < "2025-06-20"
    days.refresh(t, t.scan_events.where(arrived))
    days.refresh(t, t.scan_events, t.scan_events.where(~arrived))
    assert len(set(days.store.commit_record()["partitions"].values())) == 2
    # Half months are answered from the same stored days.
    half = "day(business_date) <= 15"
    check(days.period(F.date_format("business_date", "yyyy-MM"), F.expr(half)), t, root, spark, half)
