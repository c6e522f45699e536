"""The newest readings of each machine against a plain ranking, with one machine that sends most."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import diff, sf_dir
from yardsight.operators.telemetry import latest_readings
from yardsight.plans import reports


@pytest.mark.parametrize("n", [1, 7, 100, 10_000])
def test_equals_a_ranking(spark, n):
    readings = reports.machine_reading_ingest(spark, sf_dir("odd"))
    # Made up: machine 99 has many readings, several at the same second.
    hot = readings.withColumn("machine_id", F.lit(99)).withColumn("recorded_at_utc", F.date_trunc("hour", "recorded_at_utc"))
    both = readings.unionByName(hot)
    rank = F.rank().over(Window.partitionBy("machine_id").orderBy(F.desc("recorded_at_utc")))
    want = both.withColumn("rank", rank).where(F.col("rank") <= n).drop("rank")
    assert not diff(latest_readings(both, n).collect(), want.collect())
