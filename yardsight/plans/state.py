"""Versioned unit-state table: one full snapshot per run, published atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.scanlog import unit_state
from ..sources.store import VersionedTable

UNIT_STATE_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("tag_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("location_id", T.IntegerType()),
    T.StructField("last_moved_at_utc", T.TimestampType()),
    T.StructField("event_count", T.LongType())])


def unit_state_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, UNIT_STATE_SCHEMA)


def write_unit_state(spark: SparkSession, tagged_units: DataFrame, scan_events: DataFrame,
                     root: str, run_id: int | None = None) -> int:
    """Fold the log and publish the snapshot as the table's next version."""
    snap = unit_state(tagged_units, scan_events).select(*UNIT_STATE_SCHEMA.fieldNames())
    return unit_state_table(spark, root).write(snap, {"run_id": run_id})
