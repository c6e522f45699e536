"""Machine alerts kept right while readings stream in, late ones included.

An alert depends on few readings around it: a state change on the one before, a fault
streak on the one before and the two after its start.  So readings that land on one day
can change the machine's alerts of that day, of the next day with readings and of the
two before it.  These days are rebuilt from the landed readings and replaced at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.telemetry import machine_alerts, resolve_readings
from ..sources.store import PartitionStore
from ..sources.tables import YardTables
from .jobs import READING_SCHEMA, committed
from .landing import LandedLog, new_rows

ALERT_COLUMNS = ["machine_id", "alert", "at_utc", "status_code", "temperature_c"]
ALERT_SCHEMA = T.StructType([
    T.StructField("machine_id", T.IntegerType()), T.StructField("alert", T.StringType()),
    T.StructField("at_utc", T.TimestampType()), T.StructField("status_code", T.ShortType()),
    T.StructField("temperature_c", T.DecimalType(6, 1)), T.StructField("alert_date", T.DateType())])


def days_to_rebuild(readings: DataFrame, landed: DataFrame) -> DataFrame:
    """Machine days near those that ``landed``; ``redo`` marks the ones whose alerts may change."""
    days = (readings.select("machine_id", "recorded_date", F.lit(False).alias("new"))
            .union(landed.select("machine_id", "recorded_date", F.lit(True)))
            .groupBy("machine_id", "recorded_date").agg(F.max("new").alias("landed"))
            .withColumn("n", F.row_number().over(Window.partitionBy("machine_id").orderBy("recorded_date"))))
    near = (days.where("landed")
            .select("machine_id", "n", F.explode(F.sequence(F.lit(-3), F.lit(3))).alias("step"))
            .groupBy("machine_id", (F.col("n") + F.col("step")).alias("n"))
            .agg(F.max(F.col("step").between(-2, 1)).alias("redo")))
    return days.join(near, ["machine_id", "n"]).select("machine_id", "recorded_date", "redo")


class MachineAlertSink:
    """Lands resolved readings and keeps one table of state changes, hot readings and fault streaks."""

    def __init__(self, spark: SparkSession, root: str, tables: Callable[[], YardTables]):
        self.tables = tables
        self.log = LandedLog(spark, f"{root}/readings", READING_SCHEMA, "recorded_date", "received_at_utc")
        self.alerts = PartitionStore(spark, f"{root}/alerts", "alert_date", ALERT_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if committed(self.alerts, batch_id):
            return
        machines = self.tables().machines
        if not self.log.has(batch_id):
            fresh = new_rows(resolve_readings(batch, machines), self.log.read(), READING_SCHEMA.fieldNames(),
                             "received_at_utc")
            self.log.land(batch_id, fresh, F.to_date("recorded_at_utc"))
        landed = self.log.read()
        near = days_to_rebuild(landed, self.log.last_batch())
        # Only dates come to the driver, to read no other partitions.
        dates = near.groupBy("recorded_date").agg(F.max("redo").alias("redo")).collect()
        record = self.alerts.commit_record()
        if not dates:
            self.alerts.publish(record["version"], [], {"batch_id": batch_id})
            return
        redo = near.where("redo").select("machine_id", F.col("recorded_date").alias("alert_date"))
        redone = [d.recorded_date for d in dates if d.redo]
        around = (landed.where(F.col("recorded_date").isin([d.recorded_date for d in dates]))
                  .join(near, ["machine_id", "recorded_date"], "left_semi")
                  .drop("recorded_date"))
        rebuilt = (machine_alerts(around, machines).withColumn("alert_date", F.to_date("at_utc"))
                   .join(redo, ["machine_id", "alert_date"], "left_semi"))
        kept = (self.alerts.read(record).where(F.col("alert_date").isin(redone))
                .join(redo, ["machine_id", "alert_date"], "left_anti"))
        version = int(record["version"]) + 1
        written = self.alerts.write_version(version, rebuilt.unionByName(kept))
        self.alerts.publish(version, written, {"batch_id": batch_id}, dropped=[str(d) for d in redone])

    def table(self) -> DataFrame:
        return self.alerts.read().select(*ALERT_COLUMNS)
