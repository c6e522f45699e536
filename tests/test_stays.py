"""Stays over a made-up log with copies, missing values and an id that repeats with other values."""

from __future__ import annotations

from builders import event, events, locations, ts
from yardsight.functions.time import utc_literal
from yardsight.operators.stays import location_stays

LOG = [
    *[event(1, 10, "Receive", None, 1, "2025-01-30 08:00:00")] * 3,
    event(2, 10, "Move", 1, 2, "2025-01-30 09:00:00"),
    *[event(3, 10, "CheckOut", 2, None, "2025-03-02 08:00:00")] * 2,
    # Without a unit, the next scan is found within a month only.
    *[event(4, None, "Receive", None, 1, "2025-02-01 08:00:00")] * 2,
    event(5, None, "Move", 1, 2, "2025-02-02 08:00:00"),
    event(6, None, "Move", 2, 1, "2025-03-01 08:00:00"),
    event(7, 11, "Receive", None, 1, "2025-02-01 10:00:00"),
    event(7, 11, "Move", 1, 2, "2025-02-01 11:00:00"),
    event(8, 12, "Receive", None, 1, "2025-02-01 08:00:00") | {"scanned_at_utc": None},
    event(9, 12, "Move", 1, 3, "2025-02-01 09:00:00"),
]


def stays(spark):
    return location_stays(events(spark, LOG), locations(spark), utc_literal("2025-04-01 00:00:00"))


def test_each_event_starts_one_stay_that_its_units_next_event_ends(spark):
    def seconds(at):
        return at and at.timestamp()

    got = [(r.event_id, r.location_id, seconds(r.arrived_at_utc), seconds(r.departed_at_utc))
           for r in stays(spark).collect()]
    want = [(1, 1, "2025-01-30 08:00:00", "2025-01-30 09:00:00"), (2, 2, "2025-01-30 09:00:00", "2025-03-02 08:00:00"),
            (4, 1, "2025-02-01 08:00:00", "2025-02-02 08:00:00"), (5, 2, "2025-02-02 08:00:00", None),
            (6, 1, "2025-03-01 08:00:00", None),
            (7, 1, "2025-02-01 10:00:00", "2025-02-01 11:00:00"), (7, 2, "2025-02-01 11:00:00", None),
            (8, 1, None, None), (9, 3, "2025-02-01 09:00:00", None)]
    assert sorted(got, key=repr) == sorted(
        [(e, place, seconds(a and ts(a)), seconds(d and ts(d))) for e, place, a, d in want], key=repr)


def test_the_log_is_dealt_out_by_unit_and_month_only(spark):
    plan = stays(spark)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item_id" in plan
    assert "hashpartitioning(event_id" not in plan
