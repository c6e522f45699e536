"""Streamed machine alerts equal those of all readings at once; keys between dashboard tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import diff, sf_dir
from yardsight.operators.telemetry import machine_alerts, machine_reading_ingest
from yardsight.plans.star_schema import RELATIONSHIPS, key_matches, star_schema_publish
from yardsight.session import fresh_store
from yardsight.sources.tables import YardTables
from yardsight.streaming.alerts import MachineAlertSink


def test_late_and_repeated_readings_correct_the_alerts(spark):
    t = YardTables(spark, sf_dir("odd"))
    part = F.pmod(F.hash("received_at_utc"), F.lit(12))
    sink = MachineAlertSink(spark, fresh_store(spark, "alerts-test"), lambda: t)
    # Most readings first, then some from all over the history, then these again with the rest.
    for n, some in enumerate([part > 2, part == 1, part < 3]):
        sink(t.machine_readings.where(some), n)
    want = machine_alerts(machine_reading_ingest(t.machine_readings, t.machines), t.machines)
    assert not diff(sink.table().collect(), want.collect())


def test_key_matches_counts_rows(spark):
    tables = {"a": spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int"),
              "b": spark.createDataFrame([(1,), (1,), (None,)], "id int"),
              "none": spark.createDataFrame([], "k int")}
    assert tuple(key_matches(tables, "a", "k", "b", "id").first()) == ("a", "b", 4, 1, 1)
    assert tuple(key_matches(tables, "none", "k", "b", "id").first()) == ("none", "b", 0, 0, 0)


def test_star_schema_has_a_row_for_each_relationship(spark):
    rows = {(r.from_table, r.to_table): r for r in star_schema_publish(spark, sf_dir("sf0.001")).collect()}
    assert set(rows) == {(r[0], r[2]) for r in RELATIONSHIPS}
    log = YardTables(spark, sf_dir("sf0.001"))
    assert rows["exception", "date"].from_rows == log.scan_exceptions.count()
    assert rows["inventory", "product"].from_rows == log.tagged_units.count()
