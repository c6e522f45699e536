"""Plan properties the jobs rely on: pushed filters and pruned columns."""

from __future__ import annotations

import re

from conftest import sf_dir
from yardsight.plans import reports


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_time_window_reaches_the_scan(spark):
    text = plan_text(reports.exceptions_last_24h(spark, sf_dir("sf0.001")))
    assert "GreaterThanOrEqual(occurred_at_utc" in text
    assert "LessThanOrEqual(occurred_at_utc" in text


def test_rollup_reads_only_needed_scan_log_columns(spark):
    text = plan_text(reports.daily_movement_rollup(spark, sf_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    log = [s for s in schemas if "event_type" in s]
    assert log, text
    for s in log:
        assert "client_scan_id" not in s and "reference" not in s and "received_at_utc" not in s
