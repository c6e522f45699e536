"""Missing values stay missing and never hide a row."""

from __future__ import annotations

from decimal import Decimal

from builders import event, events, frame, locations, products, ts, units
from yardsight.functions.time import utc_literal
from yardsight.operators.fleet import clean_ping_values
from yardsight.operators.inventory import items_overdue


def test_missing_speed_stays_missing(spark):
    # Made-up truck positions for the test.
    pings = frame(spark, "gps_pings", [
        dict(ping_id=n, truck_id=1, latitude=1.0, longitude=1.0, speed_mph=s, heading_deg=0,
             recorded_at_utc=ts("2025-03-01 08:00:00"), received_at_utc=ts("2025-03-01 08:00:00"))
        for n, s in enumerate([None, -3.0, 12.25])])
    speeds = [r.speed_mph for r in clean_ping_values(pings).orderBy("ping_id").collect()]
    assert speeds == [None, Decimal("0.0"), Decimal("12.2")]


def test_overdue_unit_at_unknown_location_is_listed(spark):
    log = events(spark, [event(1, 10, "Receive", None, 1, "2025-01-01 10:00:00"),
                         event(2, 11, "Receive", None, 9999, "2025-01-01 10:00:00")])
    found = items_overdue(units(spark), log, products(spark), locations(spark), utc_literal("2025-07-08 00:00:00"))
    assert sorted((r.location_code is None, r.severity) for r in found.collect()) == [
        (False, "Critical"), (True, "Critical")]
