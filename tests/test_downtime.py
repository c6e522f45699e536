"""Queues during machine faults and gaps in scan histories, against plain loops and small cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from builders import event, events, ts
from yardsight.operators.downtime import fault_queue
from yardsight.operators.history import missing_scans

START = ts("2025-03-01 20:00:00")


def at(hours):
    return START + dt.timedelta(hours=hours)


def test_fault_queue_equals_comparing_every_stay_with_every_fault(spark):
    """Made-up stays and faults on whole hours, so that many start and end together."""
    rng = random.Random(5)
    machines = {1: 7, 2: 7, 3: 8}
    weights = {item: Decimal(rng.randrange(1, 9000)) for item in range(25)}
    stays, faults = [], []
    for item in range(30):                    # the last five units aren't registered
        times = sorted(rng.randrange(0, 60) for _ in range(8))
        for n, (begin, end) in enumerate(zip(times, [*times[1:], None])):
            stays.append((item * 10 + n, item, rng.choice([7, 7, 8, 9]), begin, end))
    for machine in machines:
        times = sorted(rng.sample(range(0, 70), 12))
        faults += [(machine, begin, end) for begin, end in zip(times[::2], times[1::2])]
    faults.append((3, 200, 200))

    want = set()
    for machine, begin, end in faults:
        there = [s for s in stays if s[2] == machines[machine] and s[3] < end and (s[4] is None or s[4] > begin)]
        units = {s[1] for s in there}
        hours = sum(min(end, end if s[4] is None else s[4]) - max(begin, s[3]) for s in there)
        tons = sum((weights.get(u, Decimal(0)) for u in units), Decimal(0)) / 2000
        want.add((machine, at(begin).timestamp(), machines[machine], len(units),
                  tons.quantize(Decimal("0.001"), "ROUND_HALF_UP"), float(hours)))

    got = fault_queue(
        spark.createDataFrame([(m, at(b), at(e)) for m, b, e in faults],
                              "machine_id int, started_at_utc timestamp, ended_at_utc timestamp"),
        spark.createDataFrame([(i, u, p, at(b), None if e is None else at(e)) for i, u, p, b, e in stays],
                              "event_id long, item_id long, location_id int, arrived_at_utc timestamp, "
                              "departed_at_utc timestamp"),
        spark.createDataFrame(list(machines.items()), "machine_id int, location_id int"),
        spark.createDataFrame(list(weights.items()), "item_id long, weight_lbs decimal(12,2)"))
    rows = {(r.machine_id, r.started_at_utc.astimezone().timestamp(), r.location_id, r.units, r.tons, r.unit_hours)
            for r in got.collect()}
    assert len(want) == len(faults)
    assert rows == want


def test_missing_scans_names_the_gap(spark):
    log = events(spark, [
        event(1, 10, "Receive", None, 1, "2025-01-30 08:00:00"),
        event(2, 10, "Move", 1, 2, "2025-02-01 08:00:00"),
        event(4, 10, "Move", 3, 1, "2025-02-03 08:00:00"),       # went from 2 to 3 unseen
        event(3, 10, "CheckOut", 1, None, "2025-02-04 08:00:00"),
        event(3, 10, "CheckOut", 1, None, "2025-02-04 08:00:00"),
        event(5, 10, "Deliver", None, 1, "2025-02-05 08:00:00"),  # never loaded
        event(6, 11, "CheckIn", None, 1, "2025-02-05 08:00:00"),  # never received
    ])
    got = {r.event_id: (r.previous_event_id, r.expected_location_id, r.from_location_id)
           for r in missing_scans(log).collect()}
    assert got == {4: (2, 2, 3), 5: (3, None, None), 6: (None, None, None)}
