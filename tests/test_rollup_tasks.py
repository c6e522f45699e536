"""The roll-up's tasks grow in number with the log, not in size."""

from __future__ import annotations

from builders import event, events, locations, products, units
from conftest import diff
from yardsight.operators import movement


def test_more_scans_are_rolled_up_by_more_tasks(spark, monkeypatch):
    log = events(spark, [event(n, 10 + n % 3, "Move", 1, 2, f"2025-03-{1 + n % 28:02d} 10:00:00", op=n % 5) for n in range(60)])
    tables = log, units(spark), products(spark), locations(spark)
    want = movement.daily_movement(*tables).collect()
    monkeypatch.setattr(movement, "SCANS_PER_TASK", 2)
    small = movement.daily_movement(*tables)
    assert small.rdd.getNumPartitions() == 30
    assert not diff(small.collect(), want)
