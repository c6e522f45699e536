"""Incremental daily movement roll-up with a run log and an atomic watermark.

A run takes the scan events above the last committed watermark (up to the
largest event_id present when it starts), finds the (business day,
location) cells they touch, recomputes every category row of those cells
from the full log bounded by the run's upper event_id, and publishes the
replaced days together with the new watermark in one commit record.
Late events therefore reopen their own day, copies count once, and any
split of the log into runs yields the same roll-up as a full rebuild.

Run states go to a run log (one small JSON file per state change):
Running, Succeeded, Failed.  A new run is refused while another run younger
than 30 minutes is Running; older Running runs are marked Failed with the
message 'Abandoned'.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import utc_literal
from ..operators.calendar import calendar_attributes
from ..operators.movement import ROLLUP_COLUMNS, aggregate_sides, categorized_events
from ..operators.scanlog import event_sides
from ..sources.store import Files, PartitionStore

ABANDON_AFTER = dt.timedelta(minutes=30)
MAX_ERROR_LENGTH = 2000

_COUNTS = ["receipts", "check_ins", "check_outs", "moves_in", "moves_out", "truck_loads",
           "truck_deliveries", "inbound_events", "outbound_events"]
CELL_SCHEMA = T.StructType(
    [T.StructField("business_date", T.DateType()), T.StructField("location_id", T.IntegerType()),
     T.StructField("product_category", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in _COUNTS]
    + [T.StructField("inbound_tons", T.DecimalType(12, 3)),
       T.StructField("outbound_tons", T.DecimalType(12, 3)),
       T.StructField("distinct_items", T.IntegerType()),
       T.StructField("distinct_operators", T.IntegerType()),
       T.StructField("first_scan_at_utc", T.TimestampType()),
       T.StructField("last_scan_at_utc", T.TimestampType()),
       T.StructField("loaded_by_run_id", T.LongType()),
       T.StructField("business_month", T.StringType())])



def business_month() -> F.Column:
    """Storage partition of a roll-up row.

    The roll-up is stored in month partitions: a run rewrites the months it
    touches (untouched cells carried over with their run id), keeping files
    few and large.
    """
    return F.date_format(F.col("business_date"), "yyyy-MM")

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("month_name", T.StringType()),
    T.StructField("year_month", T.StringType()), T.StructField("iso_week", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()), T.StructField("day_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType())])


class RunInProgress(RuntimeError):
    """Another run started less than 30 minutes ago and is still Running."""


def _utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _iso(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).isoformat()


class RunLog:
    """Append-only run log: one JSON record per state change of a run."""

    def __init__(self, spark: SparkSession, root: str, process: str):
        self.root = root.rstrip("/")
        self.process = process
        self.files = Files(spark, self.root)

    def _records(self) -> list[dict[str, Any]]:
        out = []
        for name in self.files.list_names(self.root):
            if name.endswith(".json"):
                out.append(json.loads(self.files.read_text(f"{self.root}/{name}")))
        return out

    def runs(self) -> list[dict[str, Any]]:
        """Latest state of every run, by run id."""
        latest: dict[int, dict[str, Any]] = {}
        for r in self._records():
            if r["run_id"] not in latest or r["seq"] > latest[r["run_id"]]["seq"]:
                latest[r["run_id"]] = r
        return [latest[k] for k in sorted(latest)]

    def write(self, run: dict[str, Any]) -> dict[str, Any]:
        run = dict(run)
        run["seq"] = run.get("seq", 0) + 1
        name = f"run-{run['run_id']:012d}-{run['seq']:03d}.json"
        # Of two starters only one can create the first file of a run.
        try:
            self.files.create_text(f"{self.root}/{name}", json.dumps(run, sort_keys=True))
        except Exception as exc:
            if self.files.exists(f"{self.root}/{name}"):
                raise RunInProgress(f"run {run['run_id']} belongs to another starter") from exc
            raise
        return run

    def begin(self, now: dt.datetime, committed: dict[str, Any] | None = None) -> dict[str, Any]:
        """Starts a run; ``committed`` is what the last commit says of the run that made it."""
        runs = self.runs()
        for n, r in enumerate(runs):
            # A run that stopped between its commit and its last log entry has succeeded.
            if committed and r["status"] == "Running" and r["run_id"] == committed.get("run_id"):
                runs[n] = self.write({**r, **committed.get("stats", {}), "status": "Succeeded",
                                      "ended_at_utc": _iso(now)})
        for r in runs:
            if r["status"] != "Running":
                continue
            started = dt.datetime.fromisoformat(r["started_at_utc"])
            if now - started < ABANDON_AFTER:
                raise RunInProgress(f"run {r['run_id']} started at {r['started_at_utc']}")
            self.write({**r, "status": "Failed", "error_message": "Abandoned",
                        "ended_at_utc": _iso(now)})
        run_id = (runs[-1]["run_id"] + 1) if runs else 1
        return self.write({"run_id": run_id, "process": self.process, "status": "Running",
                           "started_at_utc": _iso(now), "ended_at_utc": None,
                           "rows_extracted": None, "rows_written": None,
                           "affected_days": None, "error_message": None, "seq": 0})


class IncrementalRollup:
    """The roll-up table, its watermark, the run log and the calendar under one folder."""

    def __init__(self, spark: SparkSession, root: str, process: str = "daily_movement"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.cells = PartitionStore(spark, f"{self.root}/cells", "business_month", CELL_SCHEMA)
        self.calendar = PartitionStore(spark, f"{self.root}/calendar", "year", CALENDAR_SCHEMA)
        self.log = RunLog(spark, f"{self.root}/runlog", process)

    def run_log(self) -> DataFrame:
        """The run log as a DataFrame (latest state per run; a small control table)."""
        schema = ("run_id long, process string, status string, started_at timestamp, "
                  "ended_at timestamp, rows_extracted long, rows_written long, "
                  "affected_days long, error_message string")
        rows = []
        for r in self.log.runs():
            rows.append((r["run_id"], r["process"], r["status"],
                         dt.datetime.fromisoformat(r["started_at_utc"]),
                         dt.datetime.fromisoformat(r["ended_at_utc"]) if r.get("ended_at_utc")
                         else None, r.get("rows_extracted"), r.get("rows_written"),
                         r.get("affected_days"), r.get("error_message")))
        return self.spark.createDataFrame(rows, schema)

    def watermark(self) -> int:
        return int(self.cells.commit_record()["meta"].get("watermark", 0))

    def table(self) -> DataFrame:
        return self.cells.read().drop("business_month")

    def calendar_table(self) -> DataFrame:
        return self.calendar.read()

    def run(self, scan_events: DataFrame, tagged_units: DataFrame, products: DataFrame,
            locations: DataFrame, now: dt.datetime | None = None,
            fail_before_commit: bool = False) -> dict[str, Any]:
        """One incremental run; returns its final run-log record."""
        now = now or _utcnow()
        run = self.log.begin(now, self.cells.commit_record()["meta"])
        try:
            stats = self._apply(run["run_id"], scan_events, tagged_units, products, locations,
                                fail_before_commit)
        except Exception as exc:
            self.log.write({**run, "status": "Failed", "ended_at_utc": _iso(_utcnow()),
                            "error_message": str(exc)[:MAX_ERROR_LENGTH]})
            raise
        return self.log.write({**run, **stats, "status": "Succeeded",
                               "ended_at_utc": _iso(_utcnow())})

    def _apply(self, run_id: int, log: DataFrame, tagged_units: DataFrame, products: DataFrame,
               locations: DataFrame, fail_before_commit: bool) -> dict[str, Any]:
        record = self.cells.commit_record()
        low = int(record["meta"].get("watermark", 0))
        # Only ids above the watermark can raise the bound; the filter reaches the parquet
        # scan, so row groups of an arrival-ordered log below it are skipped.
        top = log.where(F.col("event_id") > low).agg(F.max("event_id")).first()[0]
        high = max(low, int(top) if top is not None else low)
        meta = {"watermark": high, "run_id": run_id}
        if high == low:
            # Nothing new: succeed, write nothing, still record the (unchanged) watermark.
            if fail_before_commit:
                raise RuntimeError("stopped before commit")
            stats = {"rows_extracted": 0, "rows_written": 0, "affected_days": 0}
            self.cells.publish(record["version"], [], {**meta, "stats": stats})
            return stats
        new = log.where((F.col("event_id") > low) & (F.col("event_id") <= high))
        return self.apply_increment(run_id, new, log.where(F.col("event_id") <= high),
                                    tagged_units, products, locations, meta,
                                    fail_before_commit=fail_before_commit)

    def _known_scans(self, record: dict[str, Any], days: list[dt.date]) -> int:
        """Scans in the stored cells of these days, to size a rebuild; one with two sides counts twice.

        Scans whose unit was unknown when their cells were built are missing.
        """
        cells = self.cells.read(record).where(F.col("business_month").isin(*{d.strftime("%Y-%m") for d in days})
                                              & F.col("business_date").isin(*days))
        return cells.agg(F.sum(F.col("inbound_events") + F.col("outbound_events"))).first()[0] or 0

    def apply_increment(self, run_id: int, new: DataFrame, full_log: DataFrame,
                        tagged_units: DataFrame, products: DataFrame, locations: DataFrame,
                        meta: dict[str, Any], fail_before_commit: bool = False) -> dict[str, Any]:
        """Rebuild the cells touched by ``new`` from ``full_log`` and publish them with ``meta``."""
        record = self.cells.commit_record()
        ev_cols = ["event_id", "from_location_id", "to_location_id", "scanned_at_utc"]
        # The touched cells stay a table, written once; only their days come to the driver.
        cells_at = f"{self.root}/touched/{uuid.uuid4().hex}"
        extract_obs = Observation("extracted")
        scans = new.select(*ev_cols).observe(extract_obs, F.count(F.lit(1)).alias("rows"))
        event_sides(scans, locations).select("business_date", "location_id").distinct().write.parquet(cells_at)
        touched = self.spark.read.parquet(cells_at)
        extracted = int(extract_obs.get.get("rows", 0))
        days = sorted(r[0] for r in touched.select("business_date").distinct().collect())
        if not days:
            if fail_before_commit:
                raise RuntimeError("stopped before commit")
            stats = {"rows_extracted": extracted, "rows_written": 0, "affected_days": 0}
            self.cells.publish(record["version"], [], {**meta, "stats": stats})
            return stats
        lo_day, hi_day = days[0], days[-1]
        # A local business day lies within one UTC day either side of its date; read
        # only those UTC days (the range bound lets parquet skip row groups, the day
        # set prunes a date-partitioned log).
        utc_days = sorted({d + dt.timedelta(days=k) for d in days for k in (-1, 0, 1)})
        t = F.col("scanned_at_utc")
        window = full_log.where(
            (t >= utc_literal(dt.datetime.combine(lo_day, dt.time(0)) - dt.timedelta(days=1)))
            & (t < utc_literal(dt.datetime.combine(hi_day, dt.time(0)) + dt.timedelta(days=2)))
            & F.to_date(t).isin(*utc_days))
        if "scan_date" in full_log.columns:
            # A log partitioned by UTC scan date is pruned to just those partitions.
            window = window.where(F.col("scan_date").isin(*utc_days))
        sides = event_sides(categorized_events(window, tagged_units, products), locations)
        written_obs = Observation("written")
        # The stored cells tell how many scans the rebuild takes, so the log isn't read to count them.
        rebuilt = (aggregate_sides(sides.join(touched, ["business_date", "location_id"],
                                              "left_semi"), extracted + self._known_scans(record, days))
                   .withColumn("loaded_by_run_id", F.lit(run_id).cast("long"))
                   .observe(written_obs, F.count(F.lit(1)).alias("rows")))
        months = sorted({d.strftime("%Y-%m") for d in days})
        carried = (self.cells.read(record).where(F.col("business_month").isin(*months))
                   .join(touched, ["business_date", "location_id"], "left_anti"))
        new_parts = rebuilt.withColumn("business_month", business_month()).select(
            *CELL_SCHEMA.fieldNames()).unionByName(carried.select(*CELL_SCHEMA.fieldNames()))
        version = max(int(record["version"]) + 1, run_id)
        written = self.cells.write_version(version, new_parts)
        rows_written = int(written_obs.get.get("rows", 0))
        self._extend_calendar(version, lo_day, hi_day)
        if fail_before_commit:
            raise RuntimeError("stopped before commit")
        stats = {"rows_extracted": extracted, "rows_written": rows_written, "affected_days": len(days)}
        self.cells.publish(version, written, {**meta, "stats": stats},
                           dropped=[m for m in months if m not in written])
        return stats

    def _extend_calendar(self, run_id: int, lo: dt.date, hi: dt.date) -> None:
        """Add only the missing days of [lo, hi] to the stored calendar.

        The commit record lists the covered days (a calendar-sized list), so
        finding the missing ones needs no scan of the stored table.
        """
        rec = self.calendar.commit_record()
        covered = set(rec["meta"].get("days", []))
        wanted = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
        missing = [d for d in wanted if d.isoformat() not in covered]
        if not missing:
            return
        days = self.spark.createDataFrame([(d,) for d in missing], "date date")
        years = sorted({d.year for d in missing})
        merged = self.calendar.read(rec).where(F.col("year").isin(*years)).unionByName(
            calendar_attributes(days).select(*CALENDAR_SCHEMA.fieldNames()))
        written = self.calendar.write_version(run_id, merged)
        self.calendar.publish(run_id, written, {
            "run_id": run_id, "days": sorted(covered | {d.isoformat() for d in missing})})


def rollup_table_from_store(spark: SparkSession, root: str) -> DataFrame:
    return IncrementalRollup(spark, root).table().select(*ROLLUP_COLUMNS, "loaded_by_run_id")



def write_rollup(df: DataFrame, path: str, run_id: int, loaded_at: dt.datetime | None = None,
                 mode: str = "overwrite") -> None:
    """Write a full roll-up partitioned by business_date, stamped with run id and load time."""
    loaded_at = loaded_at or _utcnow()
    (df.withColumn("loaded_by_run_id", F.lit(run_id).cast("long"))
     .withColumn("loaded_at_utc", utc_literal(loaded_at))
     .hint("rebalance", "business_date")
     .write.mode(mode).partitionBy("business_date").parquet(path))
