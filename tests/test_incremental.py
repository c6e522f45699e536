"""Incremental roll-up: any split into runs equals the full rebuild; runs are atomic."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import event, events, locations, products, units
from conftest import diff
from yardsight.operators.movement import daily_movement
from yardsight.plans.incremental import IncrementalRollup, RunInProgress
from yardsight.session import fresh_store

NOW = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)

# Made-up log: a receive, a move, a copy of the move, a checkout, and a scan from
# March 3rd that arrives two days late (largest event_id).
LOG = [
    event(1, 10, "Receive", None, 1, "2025-03-03 15:00:00"),
    event(2, 11, "Receive", None, 1, "2025-03-03 15:20:00", weight="65.00"),
    event(3, 10, "Move", 1, 2, "2025-03-04 10:00:00"),
    event(3, 10, "Move", 1, 2, "2025-03-04 10:00:00"),
    event(4, 11, "CheckOut", 1, None, "2025-03-05 02:30:00", weight="65.00"),
    event(5, 12, "Receive", None, 3, "2025-03-03 23:30:00", "2025-03-05 23:30:00", weight="420.00"),
    event(6, 10, "Move", 2, 99, "2025-03-05 08:00:00"),
]


def full(spark, log):
    return daily_movement(log, units(spark), products(spark), locations(spark))


def cells(job):
    return job.table().drop("loaded_by_run_id").collect()


def test_runs_in_any_split_equal_full_rebuild(spark):
    log = events(spark, LOG)
    job = IncrementalRollup(spark, fresh_store(spark, "inc"))
    for upto in (2, 4, 6):
        part = events(spark, [r for r in LOG if r["event_id"] <= upto])
        job.run(part, units(spark), products(spark), locations(spark), now=NOW)
    r = job.run(log, units(spark), products(spark), locations(spark), now=NOW)
    assert r["status"] == "Succeeded"
    assert not diff(cells(job), full(spark, log).collect())
    assert job.watermark() == 6


def test_late_event_reopens_its_day_and_keeps_other_cells(spark):
    job = IncrementalRollup(spark, fresh_store(spark, "late"))
    first = events(spark, [r for r in LOG if r["event_id"] <= 4])
    job.run(first, units(spark), products(spark), locations(spark), now=NOW)
    before = {(r.business_date, r.location_id, r.product_category): r.loaded_by_run_id
              for r in job.table().collect()}
    late = events(spark, [r for r in LOG if r["event_id"] <= 5])
    r = job.run(late, units(spark), products(spark), locations(spark), now=NOW)
    assert r["rows_extracted"] == 1 and r["affected_days"] == 1
    after = {(x.business_date, x.location_id, x.product_category): x.loaded_by_run_id
             for x in job.table().collect()}
    new_cells = set(after) - set(before)
    assert new_cells == {(dt.date(2025, 3, 4), 3, "Pipe")}   # Europe/Berlin local day
    assert all(after[k] == before[k] for k in before)


def test_empty_increment_succeeds_and_keeps_watermark(spark):
    log = events(spark, LOG)
    job = IncrementalRollup(spark, fresh_store(spark, "empty"))
    job.run(log, units(spark), products(spark), locations(spark), now=NOW)
    snap = cells(job)
    r = job.run(log, units(spark), products(spark), locations(spark), now=NOW)
    assert (r["status"], r["rows_extracted"], r["rows_written"]) == ("Succeeded", 0, 0)
    assert job.watermark() == 6 and not diff(cells(job), snap)


def test_failed_run_changes_neither_table_nor_watermark(spark):
    job = IncrementalRollup(spark, fresh_store(spark, "fail"))
    first = events(spark, [r for r in LOG if r["event_id"] <= 2])
    job.run(first, units(spark), products(spark), locations(spark), now=NOW)
    snap, wm = cells(job), job.watermark()
    with pytest.raises(RuntimeError):
        job.run(events(spark, LOG), units(spark), products(spark), locations(spark),
                now=NOW, fail_before_commit=True)
    assert job.watermark() == wm and not diff(cells(job), snap)
    assert job.log.runs()[-1]["status"] == "Failed"
    # A restart resumes from the last committed watermark.
    job.run(events(spark, LOG), units(spark), products(spark), locations(spark), now=NOW)
    assert not diff(cells(job), full(spark, events(spark, LOG)).collect())


def test_young_running_run_blocks_and_old_one_is_abandoned(spark):
    job = IncrementalRollup(spark, fresh_store(spark, "lock"))
    job.log.begin(NOW)
    with pytest.raises(RunInProgress):
        job.run(events(spark, LOG), units(spark), products(spark), locations(spark),
                now=NOW + dt.timedelta(minutes=10))
    r = job.run(events(spark, LOG), units(spark), products(spark), locations(spark),
                now=NOW + dt.timedelta(minutes=45))
    runs = job.log.runs()
    assert runs[0]["status"] == "Failed" and runs[0]["error_message"] == "Abandoned"
    assert r["status"] == "Succeeded" and r["run_id"] == 2


def test_calendar_gets_only_missing_days(spark):
    job = IncrementalRollup(spark, fresh_store(spark, "cal"))
    job.run(events(spark, LOG), units(spark), products(spark), locations(spark), now=NOW)
    cal = job.calendar_table().collect()
    assert sorted(r.date for r in cal) == [dt.date(2025, 3, d) for d in (3, 4, 5)]
    assert len({r.date_key for r in cal}) == len(cal)


def test_run_log_feeds_health_signals(spark):
    from yardsight.functions.time import utc_literal
    from yardsight.operators.lookups import etl_health

    job = IncrementalRollup(spark, fresh_store(spark, "health"))
    first = events(spark, [r for r in LOG if r["event_id"] <= 4])
    job.run(first, units(spark), products(spark), locations(spark), now=NOW)
    with pytest.raises(RuntimeError):
        job.run(events(spark, LOG), units(spark), products(spark), locations(spark),
                now=NOW, fail_before_commit=True)
    runs = job.run_log()
    assert [r.status for r in runs.orderBy("run_id").collect()] == ["Succeeded", "Failed"]
    h = {r.run_id: r for r in etl_health(runs, utc_literal("2099-01-01 00:00:00")).collect()}
    assert h[2].failed and not h[1].failed
    assert h[1].late_data and h[1].no_success_last_hour


def counted(spark, rows):
    """The rows as a table, and a counter of how many were read from it."""
    seen = spark.sparkContext.accumulator(0)

    def read(row):
        seen.add(1)
        return row

    table = events(spark, rows)
    return spark.createDataFrame(table.rdd.map(read), table.schema), seen


def test_an_increment_reads_the_log_once(spark):
    job = IncrementalRollup(spark, fresh_store(spark, "once"))
    for run, upto in enumerate((4, 6), 1):
        new = events(spark, [r for r in LOG if upto - 4 < r["event_id"] <= upto])
        log, seen = counted(spark, [r for r in LOG if r["event_id"] <= upto])
        job.apply_increment(run, new, log, units(spark), products(spark), locations(spark), {})
        assert seen.value == upto + 1                              # with the copy
    assert not diff(cells(job), full(spark, events(spark, LOG)).collect())
    days = [dt.date(2025, 3, n) for n in range(2, 6)]
    assert job._known_scans(job.cells.commit_record(), days) >= 6
    assert job._known_scans(job.cells.commit_record(), [dt.date(2025, 4, 1)]) == 0
