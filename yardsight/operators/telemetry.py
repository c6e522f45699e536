"""Machine telemetry: ingest, hourly health, board, measures and alert streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.registers import decode_status_block, encode_status_block
from ..functions.time import PLANT_ZONE, date_key, local_date
from ..functions.units import (round_half_even, status_name, temperature_level,
                               temperature_percent)
from .ordered import lag_across_buckets, positions_across_buckets

READING_COLUMNS = ["machine_id", "recorded_at_utc", "temperature_c", "status_code",
                   "cycle_count", "fault_code", "received_at_utc"]
READING_ORDER = ["recorded_at_utc", "received_at_utc", "status_code"]
LATEST_READINGS = 20_000   # that a machine's gateway holds
FAULT_STATUS = 3
RUNNING_STATUS = 2
MIN_FAULT_STREAK = 3

HOURLY_COLUMNS = ["machine_id", "hour_start_utc", "date_key", "samples", "avg_temperature_c",
                  "max_temperature_c", "running_pct", "fault_samples", "max_cycle_count"]


def resolve_readings(machine_readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Raw readings resolved to machine ids with cleaned values (before de-duplication).

    Unknown machines and unknown status codes are dropped by the inner join
    and the status filter, as the gateway does (such rows are never stored).
    """
    m = machines.select("machine_id", F.upper(F.trim(F.col("machine_code"))).alias("_code"))
    r = machine_readings.withColumn("_code", F.upper(F.trim(F.col("machine_code"))))
    r = r.join(m, "_code", "inner").where(F.col("status_code").between(0, 4))
    return r.select(
        "machine_id",
        F.coalesce(F.col("recorded_at_utc"), F.col("received_at_utc")).alias("recorded_at_utc"),
        round_half_even(F.col("temperature_c"), 1).cast("decimal(6,1)").alias("temperature_c"),
        F.col("status_code").cast("smallint").alias("status_code"),
        "cycle_count",
        F.col("fault_code").cast("smallint").alias("fault_code"),
        "received_at_utc")


def machine_reading_ingest(machine_readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Distinct resolved readings."""
    return resolve_readings(machine_readings, machines).distinct()


def ingest_counts(machine_readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Rows sent, stored (distinct resolved) and dropped, as one row."""
    sent = machine_readings.agg(F.count(F.lit(1)).alias("rows_sent"))
    stored = machine_reading_ingest(machine_readings, machines) \
        .agg(F.count(F.lit(1)).alias("rows_stored"))
    return sent.crossJoin(stored).withColumn(
        "rows_dropped", F.col("rows_sent") - F.col("rows_stored"))


def latest_readings(readings: DataFrame, n: int = LATEST_READINGS) -> DataFrame:
    """The readings of each machine that have fewer than ``n`` later ones; ties at the limit all stay.

    Readings per day find the day in which the limit falls, and only that day's times are
    then counted, so no machine's history is sorted in one task.
    """
    day = F.to_date("recorded_at_utc")
    newer = lambda col: Window.partitionBy("machine_id").orderBy(F.desc(col)).rowsBetween(Window.unboundedPreceding, -1)
    days = (readings.groupBy("machine_id", day.alias("day")).agg(F.count("*").alias("n"))
            .withColumn("later", F.coalesce(F.sum("n").over(newer("day")), F.lit(0))).where(F.col("later") < n))
    crossed = days.where(F.col("later") + F.col("n") > n).select("machine_id", "day", "later")
    times = (readings.withColumn("day", day).join(crossed, ["machine_id", "day"])
             .groupBy("machine_id", "recorded_at_utc", "later").agg(F.count("*").alias("n"))
             .withColumn("within", F.coalesce(F.sum("n").over(newer("recorded_at_utc")), F.lit(0))))
    limit = times.where(F.col("later") + F.col("within") < n).select("machine_id", F.col("recorded_at_utc").alias("since"))
    whole = days.select("machine_id", F.col("day").cast("timestamp").alias("since"))
    # A day that is crossed counts from its limit, an earlier start of the day doesn't.
    since = (whole.join(crossed.select("machine_id", F.col("day").cast("timestamp").alias("since")),
                        ["machine_id", "since"], "left_anti").unionByName(limit)
             .groupBy("machine_id").agg(F.min("since").alias("since")))
    return (readings.join(since, "machine_id").where(F.col("recorded_at_utc") >= F.col("since"))
            .select(*READING_COLUMNS))


def machine_hourly(readings: DataFrame) -> DataFrame:
    """Hourly health per machine from clean, distinct readings."""
    hour = F.date_trunc("HOUR", F.col("recorded_at_utc"))
    running = F.when(F.col("status_code") == RUNNING_STATUS, F.lit(100).cast("decimal(4,1)")) \
        .otherwise(F.lit(0).cast("decimal(4,1)"))
    agg = readings.withColumn("hour_start_utc", hour).groupBy("machine_id", "hour_start_utc").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("temperature_c").alias("_avg"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg(running).alias("_run"),
        F.count_if(F.col("status_code") == FAULT_STATUS).alias("fault_samples"),
        F.max("cycle_count").alias("max_cycle_count"))
    return agg.select(
        "machine_id", "hour_start_utc",
        date_key(local_date(F.col("hour_start_utc"), PLANT_ZONE)).alias("date_key"),
        "samples",
        F.round("_avg", 1).cast("decimal(6,1)").alias("avg_temperature_c"),
        F.col("max_temperature_c").cast("decimal(6,1)"),
        F.round("_run", 1).cast("decimal(5,1)").alias("running_pct"),
        "fault_samples", "max_cycle_count")


def machine_status(readings: DataFrame, machines: DataFrame, locations: DataFrame) -> DataFrame:
    cols = ["recorded_at_utc", "temperature_c", "status_code", "cycle_count", "fault_code"]
    last = (readings.groupBy("machine_id")
            .agg(F.max_by(F.struct(*cols), F.struct("recorded_at_utc", "received_at_utc"))
                 .alias("r")))
    m = (machines.where(F.col("is_active"))
         .join(locations.select("location_id", "location_code"), "location_id", "left")
         .join(last, "machine_id", "left"))
    return m.select(
        "machine_id", "machine_code", "machine_type", "location_code", "temp_warn_c",
        "temp_alarm_c", F.col("r.recorded_at_utc").alias("last_recorded_at_utc"),
        F.col("r.temperature_c").alias("temperature_c"),
        F.when(F.col("r").isNull(), "NoData")
         .otherwise(status_name(F.col("r.status_code"))).alias("status_name"),
        F.col("r.cycle_count").alias("cycle_count"), F.col("r.fault_code").alias("fault_code"))


def machine_measures(hourly: DataFrame, machines: DataFrame) -> DataFrame:
    h = hourly.join(machines.select("machine_id", "machine_code", "temp_warn_c"),
                    "machine_id", "left")
    has_avg = F.col("avg_temperature_c").isNotNull()
    s = F.col("samples")
    over = F.coalesce(F.col("max_temperature_c"), F.lit(0)) >= F.coalesce(F.col("temp_warn_c"),
                                                                          F.lit(0))
    agg = h.groupBy("machine_id", "machine_code").agg(
        F.sum(F.when(has_avg, F.col("avg_temperature_c").cast("double") * s)).alias("_tw"),
        F.sum(F.when(has_avg, s)).alias("_ts"),
        F.max("max_temperature_c").alias("max_temperature_c"),
        F.sum(F.col("running_pct").cast("double") * s).alias("_rw"),
        F.sum("fault_samples").alias("_f"),
        F.sum(s).alias("_s"),
        F.count_if(over).alias("hours_over_warning"))
    return agg.select(
        "machine_id", "machine_code",
        (F.col("_tw") / F.col("_ts")).alias("avg_temperature_c"),
        "max_temperature_c",
        (F.col("_rw") / F.col("_s") / 100.0).alias("running_share"),
        (F.col("_f") / F.col("_s")).alias("fault_share"),
        F.col("hours_over_warning").cast("long"))


def temperature_trend(hourly: DataFrame) -> DataFrame:
    h = hourly.where(F.col("avg_temperature_c").isNotNull())
    return h.groupBy("date_key", "machine_id").agg(
        (F.sum(F.col("avg_temperature_c").cast("double") * F.col("samples"))
         / F.sum("samples")).alias("avg_temperature_c"))


def _day(c: str = "recorded_at_utc") -> Column:
    return F.to_date(F.col(c))


def machine_state_changes(readings: DataFrame) -> DataFrame:
    """Readings whose status differs from the machine's previous reading (and each first)."""
    r = readings.select("machine_id", *READING_ORDER)
    lagged = lag_across_buckets(r, ["machine_id"], _day(), READING_ORDER, ["status_code"])
    changed = F.col("prev_status_code").isNull() | (F.col("prev_status_code") != F.col("status_code"))
    return lagged.where(changed).select(
        "machine_id", "recorded_at_utc", "status_code",
        F.col("prev_status_code").cast("smallint").alias("previous_status"))


def fault_streaks(readings: DataFrame, min_len: int = MIN_FAULT_STREAK) -> DataFrame:
    """Maximal runs of consecutive fault readings of at least ``min_len`` readings.

    Gaps and islands: for fault rows, position minus rank among fault rows
    is constant within a run.  Positions come from bucketed prefix counts,
    so no machine's whole history is ordered in one task.
    """
    r = readings.select("machine_id", *READING_ORDER, "fault_code")
    is_fault = F.col("status_code") == FAULT_STATUS
    pos = positions_across_buckets(r, ["machine_id"], _day(), READING_ORDER, flag=is_fault)
    faults = pos.where(is_fault).withColumn("island", F.col("pos") - F.col("flag_pos"))
    runs = faults.groupBy("machine_id", "island").agg(
        F.min("recorded_at_utc").alias("started_at_utc"),
        F.max("recorded_at_utc").alias("ended_at_utc"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("fault_code", "pos").alias("first_fault_code"))
    return runs.where(F.col("readings") >= min_len).select(
        "machine_id", "started_at_utc", "ended_at_utc", "readings",
        F.col("first_fault_code").cast("smallint"))


def temperature_alerts(readings: DataFrame, machines: DataFrame) -> DataFrame:
    m = machines.select("machine_id", "temp_warn_c", "temp_alarm_c")
    r = readings.join(m, "machine_id", "inner")
    t = F.col("temperature_c")
    level = temperature_level(t, F.col("temp_warn_c"), F.col("temp_alarm_c"))
    return (r.withColumn("level", level).where(F.col("level").isin("Alarm", "Warning"))
            .select("machine_id", "recorded_at_utc", "temperature_c", "level",
                    temperature_percent(t, F.col("temp_alarm_c")).alias("temperature_percent")))


def machine_alerts(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """State changes, readings over the alarm limit and starts of fault streaks, one row each."""
    no_status = F.lit(None).cast("smallint").alias("status_code")
    no_temperature = F.lit(None).cast("decimal(6,1)").alias("temperature_c")
    changes = machine_state_changes(readings).select(
        "machine_id", F.lit("StateChange").alias("alert"), F.col("recorded_at_utc").alias("at_utc"),
        "status_code", no_temperature)
    hot = temperature_alerts(readings, machines).where("level = 'Alarm'").select(
        "machine_id", F.lit("OverAlarm").alias("alert"), F.col("recorded_at_utc").alias("at_utc"),
        no_status, "temperature_c")
    lasting = fault_streaks(readings).select(
        "machine_id", F.lit("FaultStreak").alias("alert"), F.col("started_at_utc").alias("at_utc"),
        no_status, no_temperature)
    return changes.unionByName(hot).unionByName(lasting)


def status_blocks(readings: DataFrame) -> DataFrame:
    """Register blocks as a controller would expose each reading."""
    r = readings.where(F.col("temperature_c").isNotNull() & F.col("cycle_count").isNotNull())
    return r.select("machine_id", "recorded_at_utc",
                    encode_status_block(F.col("temperature_c"), F.col("status_code"),
                                        F.col("cycle_count"), F.col("fault_code"))
                    .alias("registers"))


def decode_blocks(blocks: DataFrame, registers: str = "registers") -> tuple[DataFrame, DataFrame]:
    """(decoded rows, quarantined short blocks) for a DataFrame of register arrays."""
    d = blocks.withColumn("_d", decode_status_block(F.col(registers)))
    good = d.where(F.col("_d.valid")).select(
        *[c for c in blocks.columns if c != registers],
        F.col("_d.temperature_c").alias("temperature_c"), F.col("_d.state").alias("state"),
        F.col("_d.cycle_count").alias("cycle_count"), F.col("_d.fault_code").alias("fault_code"))
    bad = d.where(~F.col("_d.valid")).drop("_d").withColumn(
        "reason", F.lit("fewer than 5 registers"))
    return good, bad
