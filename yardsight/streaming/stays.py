"""Units' stays at locations, kept current from the scan log read as a stream.

A late scan ends the stay that it falls into and may start one of its own, so each unit's
scans are kept in the stream's keyed state, on the executors' disks and in the checkpoint.
Units share that state in groups, and a group's scans are filed by month: a batch makes a few
calls per group and not per unit, and loads the months that its scans fall into and others
only as far back or ahead as their neighbours lie.

Only stays that a batch touches are written, as new rows of a landed log.  Later scans can
end a stay earlier but never later, so the earliest departure of a stay is the current one,
whatever the order of batches.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ..operators.stays import described_stays
from ..sources.tables import YardTables
from .commands import STATE_PROVIDER
from .landing import LandedLog

# Groups of units whose scans are filed together.
UNIT_GROUPS = 1 << 13

# Stands for a null while scans are filed, so that columns of ids stay whole numbers.
MISSING = -(1 << 31)

TOUCHED = "item_id long, at long, event_id long, to_location_id long, next_at long"

STAYS = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("to_location_id", T.IntegerType()), T.StructField("scanned_at_utc", T.TimestampType()),
    T.StructField("departed_at_utc", T.TimestampType())])


class UnitTimelines(StatefulProcessor):
    """Files the new scans of a group of units and gives every scan whose next one has changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.months = handle.getMapState(
            "months", "month int", "item_id array<long>, at array<long>, event_id array<long>, place array<long>")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        stored = {month for month, in self.months.keys()}
        filed: dict[int, dict[int, list[tuple]]] = {}

        def scans(month: int) -> dict[int, list[tuple]]:
            """The month's scans by unit, each unit's in order of time."""
            if month not in filed:
                filed[month] = defaultdict(list)
                for item_id, *scan in zip(*self.months.getValue((month,))) if month in stored else ():
                    filed[month][item_id].append(tuple(scan))
            return filed[month]

        new = []
        for part in rows:
            for month, item_id, *scan in zip(*(part[c].tolist() for c in ("month", "item_id", "at", "event_id", "place"))):
                here, scan = scans(month)[item_id], tuple(scan)
                position = bisect_left(here, scan[:2])
                if position == len(here) or here[position][:2] != scan[:2]:     # else it was sent again
                    here.insert(position, scan)
                    new.append((month, item_id, scan))

        active = sorted(stored | filed.keys())

        def nearest(months: Iterable[int], item_id: int, end: int) -> tuple | None:
            return next((scans(month)[item_id][end] for month in months if scans(month).get(item_id)), None)

        touched = {}
        for month, item_id, scan in new:
            here = scans(month)[item_id]
            position, at = bisect_left(here, scan[:2]), bisect_left(active, month)
            later = here[position + 1] if position + 1 < len(here) else nearest(active[at + 1:], item_id, 0)
            before = here[position - 1] if position else nearest(reversed(active[:at]), item_id, -1)
            touched[item_id, *scan] = later[0] if later else MISSING
            if before:
                touched[item_id, *before] = scan[0]
        for month in {month for month, _, _ in new}:
            self.months.updateValue((month,), tuple(list(column) for column in zip(
                *((item_id, *scan) for item_id, unit in filed[month].items() for scan in unit))))
        yield pd.DataFrame([(*scan, next_at) for scan, next_at in touched.items()],
                           columns=["item_id", "at", "event_id", "to_location_id", "next_at"], dtype="int64")

    def close(self) -> None:
        pass


def touched_stays(scan_events: DataFrame) -> DataFrame:
    """Turns a stream of scans into the scans at a location that are new or now end otherwise."""
    scan_events.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    missing = F.lit(MISSING)
    scans = scan_events.select(
        F.pmod(F.xxhash64("item_id"), F.lit(UNIT_GROUPS)).alias("unit_group"), "event_id",
        F.coalesce(F.date_format("scanned_at_utc", "yyyyMM").cast("int"), missing).alias("month"),
        F.coalesce("item_id", missing).alias("item_id"), F.coalesce("to_location_id", missing).alias("place"),
        F.coalesce(F.unix_micros("scanned_at_utc"), missing).alias("at"))
    touched = scans.groupBy("unit_group").transformWithStateInPandas(UnitTimelines(), TOUCHED, "Append", "None")
    return touched.where(F.col("to_location_id") != missing).select(
        "event_id", F.nullif("item_id", missing).alias("item_id"), F.col("to_location_id").cast("int"),
        F.timestamp_micros(F.nullif("at", missing)).alias("scanned_at_utc"),
        F.timestamp_micros(F.nullif("next_at", missing)).alias("departed_at_utc"))


class StaySink:
    """Lands batches of ``touched_stays``; ``tables`` gives the reference tables when stays are read."""

    def __init__(self, spark: SparkSession, root: str, tables: Callable[[], YardTables]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.log = LandedLog(spark, f"{self.root}/stays", STAYS, "arrival_date", "event_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A stream's own plan isn't adaptive: landed from it, each task would write a file for every date.
        at = f"{self.root}/batches/{uuid.uuid4().hex}"
        batch.write.parquet(at)
        self.log.land(batch_id, self.spark.read.schema(STAYS).parquet(at), F.to_date("scanned_at_utc"))

    def table(self, as_of: Column) -> DataFrame:
        """The current stays at known locations; open ones last until ``as_of``."""
        same = [c for c in STAYS.fieldNames() if c != "departed_at_utc"]
        current = self.log.read().groupBy(*same).agg(F.min("departed_at_utc").alias("departed_at_utc"))
        return described_stays(current, self.tables().locations, as_of)
