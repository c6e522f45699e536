"""Measures cut by dimension attributes: paths along the relationships, totals and blanks."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from yardsight.plans import reports
from yardsight.plans.star_measures import ALL, measures_by, path
from yardsight.plans.star_schema import model_tables


def test_cuts_follow_the_relationships():
    assert path("machine_hour", "location") == [("machine_id", "machine", "machine_id"),
                                                ("location_id", "location", "location_id")]
    assert path("location", "location") == []
    assert path("inventory", "date") is None and path("delivery", "location") is None


def test_totals_equal_the_cards_whatever_the_cut(spark):
    root = sf_dir("sf0.001")
    rows = {r.location_type: r for r in measures_by(
        model_tables(spark, root), {"location_type": ("location", "location_type")}).collect()}
    total, cards = rows[ALL], reports.yard_overview_cards(spark, root).first()
    for name in ("items_in_yard", "tons_on_hand", "capacity_tons", "items_overdue_30d", "items_in_transit",
                 "open_exceptions"):
        assert total[name] == cards[name], name
    assert total.avg_days_since_move == pytest.approx(cards.avg_days_since_move)
    parts = [r for kind, r in rows.items() if kind != ALL]
    assert sum(r.scans or 0 for r in parts) == total.scans
    assert sum(r.items_in_yard or 0 for r in parts) == total.items_in_yard
    # Only process locations have process dwell; deliveries have no location, so the cut doesn't change them.
    assert rows["Rack"].process_dwell_hours is None and rows["Rack"].avg_dwell_hours is not None
    assert rows["Dock"].process_dwell_hours == pytest.approx(rows["Dock"].avg_dwell_hours)
    assert {r.delivery_count for r in rows.values()} == {reports.delivery_measures(spark, root).first().delivery_count}
