"""Streaming sinks: many micro-batches and restarts give the batch results."""

from __future__ import annotations

import glob
import os
import tempfile

from types import SimpleNamespace

from builders import event, events, locations, operators_frame, products, units
from conftest import diff
from yardsight.operators.movement import daily_movement
from yardsight.session import fresh_store

# Made-up feed in arrival order, cut into files; file 3 repeats event 3 and
# carries a scan from two days earlier.
FILES = [
    [event(1, 10, "Receive", None, 1, "2025-03-03 15:00:00"),
     event(2, 11, "Receive", None, 1, "2025-03-03 15:20:00", weight="65.00")],
    [event(3, 10, "Move", 1, 2, "2025-03-04 10:00:00")],
    [event(3, 10, "Move", 1, 2, "2025-03-04 10:00:00"),
     event(4, 11, "CheckOut", 1, None, "2025-03-05 02:30:00", weight="65.00"),
     event(5, 12, "Receive", None, 3, "2025-03-03 23:30:00", "2025-03-05 23:30:00",
           weight="420.00")],
]
LATER = [event(6, 10, "Move", 2, 99, "2025-03-05 08:00:00", op=404),
         event(7, 12, "Move", 3, 1, "2025-03-02 08:00:00", "2025-03-06 08:00:00")]


def write_files(spark, folder, batches, start=0):
    for i, rows in enumerate(batches, start):
        events(spark, rows).coalesce(1).write.parquet(f"{folder}/{i}")
        # One more file of the table, as a feed lands it.
        os.makedirs(f"{folder}/scan_events.parquet", exist_ok=True)
        part, = glob.glob(f"{folder}/{i}/part-*.parquet")
        os.link(part, f"{folder}/scan_events.parquet/{i}.parquet")


def references(spark):
    return SimpleNamespace(tagged_units=units(spark), products=products(spark), operators=operators_frame(spark),
                           locations=locations(spark))


def test_unit_state_versions(spark):
    from builders import event, events, units
    from yardsight.plans.state import unit_state_table, write_unit_state

    root = fresh_store(spark, "unit-state")
    log1 = events(spark, [event(1, 10, "Receive", None, 1, "2025-03-01 10:00:00")])
    log2 = events(spark, [event(1, 10, "Receive", None, 1, "2025-03-01 10:00:00"),
                          event(2, 10, "CheckOut", 1, None, "2025-03-02 10:00:00")])
    assert write_unit_state(spark, units(spark), log1, root, 1) == 1
    assert write_unit_state(spark, units(spark), log2, root, 2) == 2
    table = unit_state_table(spark, root)
    now = {r.item_id: r.status for r in table.read().collect()}
    before = {r.item_id: r.status for r in table.read(1).collect()}
    assert now[10] == "CheckedOut" and before[10] == "InYard" and now[11] is None
