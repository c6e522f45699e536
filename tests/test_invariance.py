"""Property: any split of the log into incremental runs gives the full roll-up."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import event, events, locations, products, units
from conftest import diff
from yardsight.operators.movement import daily_movement
from yardsight.plans.incremental import IncrementalRollup
from yardsight.session import fresh_store

# Made-up log with copies, late arrivals and a day boundary in two zones.
LOG = [
    event(1, 10, "Receive", None, 1, "2025-03-03 05:30:00"),
    event(2, 11, "Receive", None, 3, "2025-03-03 23:30:00", weight="65.00"),
    event(3, 10, "Move", 1, 2, "2025-03-04 10:00:00"),
    event(3, 10, "Move", 1, 2, "2025-03-04 10:00:00"),
    event(4, 11, "CheckOut", 3, None, "2025-03-05 02:30:00", weight="65.00"),
    event(5, 12, "Receive", None, 1, "2025-03-03 04:00:00", "2025-03-06 09:00:00",
          weight="420.00"),
    event(6, 12, "Move", 1, 2, "2025-03-06 10:00:00", weight="420.00"),
    event(7, 10, "CheckOut", 2, None, "2025-03-02 23:59:59", "2025-03-07 01:00:00"),
]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(cuts=st.lists(st.integers(min_value=1, max_value=7), max_size=3, unique=True),
       shuffled=st.booleans())
def test_any_split_gives_the_full_rollup(spark, cuts, shuffled):
    job = IncrementalRollup(spark, fresh_store(spark, "prop"))
    rows = list(reversed(LOG)) if shuffled else LOG
    for cut in sorted(cuts) + [7]:
        job.run(events(spark, [r for r in rows if r["event_id"] <= cut]), units(spark),
                products(spark), locations(spark))
    want = daily_movement(events(spark, LOG), units(spark), products(spark), locations(spark))
    assert not diff(job.table().drop("loaded_by_run_id").collect(), want.collect())
