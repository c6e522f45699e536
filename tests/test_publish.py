"""Exception report: 24-hour local window, one CSV per day, publish once."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from builders import exceptions_frame, locations, operators_frame, stations_frame, ts
from yardsight.operators.exceptions import report_window, scan_exception_report
from yardsight.plans.publish import publish_exception_report, read_published


def exc(i, when, etype="UnknownTag", resolved=None):
    # Made-up rejected scans for the test.
    return dict(exception_id=i, client_scan_id=None, raw_tag=f"bx{i}", attempted_action="Move",
                exception_type=etype, message="m", item_id=None, operator_id=7, station_id=1,
                location_id=1, occurred_at_utc=ts(when),
                resolved_at_utc=ts(resolved) if resolved else None, resolved_by=None,
                published_at_utc=None)


ROWS = [exc(1, "2025-03-10 04:59:59"), exc(2, "2025-03-10 05:00:00"),
        exc(3, "2025-03-10 17:30:00.6", "WrongSite", "2025-03-11 00:00:00"),
        exc(4, "2025-03-11 04:59:59.999"), exc(5, "2025-03-11 05:00:00")]


def test_window_is_24_hours_from_local_midnight_even_on_dst_day():
    start, end = report_window("2025-03-09", "Central Standard Time")
    assert start == dt.datetime(2025, 3, 9, 6, tzinfo=dt.timezone.utc)
    assert end - start == dt.timedelta(hours=24)


def test_report_rows_and_local_rounding(spark):
    rep = scan_exception_report(exceptions_frame(spark, ROWS), operators_frame(spark),
                                stations_frame(spark), locations(spark), "2025-03-10",
                                "Central Standard Time").collect()
    assert [r.exception_id for r in rep] == [2, 3, 4]
    assert rep[1].occurred_local == dt.datetime(2025, 3, 10, 12, 30, 1)
    assert [r.resolution_status for r in rep] == ["Open", "Resolved", "Open"]
    assert rep[0].operator_name == "Test Operator" and rep[0].location_code == "S1-DOCK"


def test_publish_adds_only_new_ids(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    listed = os.path.join(out, "published")
    args = (spark, exceptions_frame(spark, ROWS), operators_frame(spark), stations_frame(spark),
            locations(spark), "2025-03-10", "Central Standard Time", out, listed)
    first = publish_exception_report(*args)
    assert first["published"] == 3
    assert {r.exception_id for r in first["stamped"].where("published_at_utc is not null")
            .collect()} == {2, 3, 4}
    assert first["summary"][0].total == 3 and first["summary"][0].open == 2
    again = publish_exception_report(*args)
    assert again["published"] == 0
    assert read_published(spark, listed).count() == 3
    csv = glob.glob(os.path.join(out, "scan-exceptions-2025-03-10", "*.csv"))
    assert len(csv) == 1
    assert open(csv[0]).readline().strip().split(",")[:2] == ["exception_id", "occurred_local"]
