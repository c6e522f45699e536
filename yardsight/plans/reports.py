"""Named reports and jobs over a folder of yard tables.

Each function takes ``(spark, root)`` - the session and the folder holding
``<table>.parquet`` files - and returns a lazy DataFrame.  Report
parameters (the as-of time, date ranges, lookup keys) are keyword
arguments with the defaults the standard dashboards and paginated
reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_literal
from ..operators import (audit, calendar, commands, downtime, exceptions, fleet, history, inventory,
                         job_runs, lookups, movement, replay, schema_rules, stays, telemetry, yard_replay)
from ..operators.scanlog import event_sides, item_state, unit_state
from ..session import fresh_store, pin_utc
from ..sources.tables import YardTables

# Snapshot time of the standard yard reports (start of the day after the history).
AS_OF = "2025-07-08 00:00:00"
# Default window of the rejected-scan lookback.
EXCEPTIONS_AS_OF = "2025-05-15 12:00:00"
RUNS_AS_OF = "2025-07-14 00:00:00"
OVERDUE_THRESHOLD_DAYS = 30
THROUGHPUT_START, THROUGHPUT_END = "2025-02-01", "2025-04-30"
CALENDAR_START, CALENDAR_END = "2025-01-01", "2025-12-31"
EXCEPTION_REPORT_DATE, EXCEPTION_REPORT_ZONE = "2025-03-10", "Central Standard Time"


def _tables(spark: SparkSession, root: str) -> YardTables:
    pin_utc(spark)
    return YardTables(spark, root)


# ---- scan log, roll-up and unit state -------------------------------------------------

def daily_movement_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return movement.daily_movement(t.scan_events, t.tagged_units, t.products, t.locations)


def item_state_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return unit_state(t.tagged_units, t.scan_events).select(
        "item_id", "tag_id", "status", "location_id", "last_moved_at_utc", "event_count")


def current_inventory(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return inventory.current_inventory(t.tagged_units, t.scan_events, utc_literal(as_of))


def scan_event_details(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.scan_event_details(t.scan_events, t.tagged_units, t.operators, t.stations,
                                      t.locations)


def recent_scans_by_station(spark: SparkSession, root: str, station_code: str | None = None,
                            top: int = 50) -> DataFrame:
    t = _tables(spark, root)
    return history.recent_scans_by_station(t.scan_events, t.stations, station_code, top)


def heat_trace(spark: SparkSession, root: str, heat: str | None = None) -> DataFrame:
    """Recall trace of one heat; by default the heat with the most units."""
    t = _tables(spark, root)
    if heat is None:
        top = (t.tagged_units.groupBy(F.upper(F.trim("heat_number")).alias("h")).count()
               .orderBy(F.col("count").desc(), "h").first())
        heat = top["h"] if top else ""
    return history.heat_trace(t.tagged_units, t.scan_events, heat)


def item_history(spark: SparkSession, root: str, tag: str | None = None,
                 top: int = 200) -> DataFrame:
    """History of one tag; by default the unit with the most events."""
    t = _tables(spark, root)
    if tag is None:
        busiest = (item_state(t.scan_events).orderBy(F.col("event_count").desc(), "item_id")
                   .select("item_id").limit(1)
                   .join(t.tagged_units.select("item_id", "tag_id"), "item_id").first())
        tag = busiest["tag_id"] if busiest else ""
    return history.item_history(t.tagged_units, t.scan_events, tag, top)


def search_items(spark: SparkSession, root: str, status: str | None = None,
                 location_code: str | None = None, site_code: str | None = None,
                 top: int = 100) -> DataFrame:
    t = _tables(spark, root)
    return inventory.search_items(t.tagged_units, t.scan_events, t.locations, status,
                                  location_code, site_code, top)


def scan_sync_lag(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.scan_sync_lag(t.scan_events, t.stations)


def missing_scans(spark: SparkSession, root: str) -> DataFrame:
    """Where units' scan histories don't connect, and between which times a scan is missing."""
    return history.missing_scans(_tables(spark, root).scan_events)


def late_data_impact(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.late_data_impact(t.scan_events, t.locations)


def calendar_dim(spark: SparkSession, root: str, start: str | None = CALENDAR_START,
                 end: str | None = CALENDAR_END) -> DataFrame:
    t = _tables(spark, root)
    ev = t.scan_events.select("event_id", "from_location_id", "to_location_id", "scanned_at_utc")
    return calendar.calendar_dim(spark, start, end, event_sides(ev, t.locations))


# ---- stock reports --------------------------------------------------------------------

def inventory_by_location(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Stock per active location; a utilisation of 100,000 % or more doesn't fit the report's column and is null."""
    t = _tables(spark, root)
    stock = inventory.inventory_by_location(t.tagged_units, t.scan_events, t.locations, utc_literal(as_of))
    return stock.withColumn("utilization_pct", F.col("utilization_pct").try_cast("decimal(6,1)"))


def inventory_report_by_location(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return inventory.inventory_report_by_location(t.tagged_units, t.scan_events, t.locations,
                                                  utc_literal(as_of))


def inventory_kpis(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return inventory.inventory_kpis(inventory_report_by_location(spark, root, as_of))


def items_overdue(spark: SparkSession, root: str, as_of: str = AS_OF,
                  threshold: int = OVERDUE_THRESHOLD_DAYS, site_code: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    df = inventory.items_overdue(t.tagged_units, t.scan_events, t.products, t.locations,
                                 utc_literal(as_of), threshold, site_code)
    return df.orderBy(F.col("days_since_last_move").desc(), "site_code", "location_code", "tag_id")


def overdue_kpis(spark: SparkSession, root: str, as_of: str = AS_OF,
                 threshold: int = OVERDUE_THRESHOLD_DAYS) -> DataFrame:
    t = _tables(spark, root)
    return inventory.overdue_kpis(inventory.items_overdue(
        t.tagged_units, t.scan_events, t.products, t.locations, utc_literal(as_of), threshold))


def item_details(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return inventory.item_details(t.tagged_units, t.scan_events, t.products, t.locations,
                                  utc_literal(as_of))


def yard_overview_cards(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return inventory.yard_overview_cards(t.tagged_units, t.scan_events, t.locations,
                                         t.scan_exceptions, utc_literal(as_of))


def yard_cards_by_site(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return inventory.yard_cards_by_site(t.tagged_units, t.scan_events, t.locations,
                                        t.scan_exceptions, utc_literal(as_of))


def stock_aging(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return inventory.stock_aging(t.tagged_units, t.scan_events, utc_literal(as_of))


def utilization_by_location(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return inventory.utilization_by_location(t.tagged_units, t.scan_events, t.locations,
                                             utc_literal(as_of))


# ---- stays and dwell ------------------------------------------------------------------

def location_stays(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return stays.location_stays(t.scan_events, t.locations, utc_literal(as_of))


def dwell_by_location(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    df = stays.dwell_by_location(location_stays(spark, root, as_of), t.locations)
    return df.orderBy(F.col("avg_dwell_hours").desc_nulls_last(), "location_id")


def process_dwell_by_location(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    df = stays.process_dwell_by_location(location_stays(spark, root, as_of), t.locations)
    return df.orderBy(F.col("process_dwell_hours").desc(), "location_id")


def dwell_quantiles_approx(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return stays.dwell_quantiles_approx(location_stays(spark, root, as_of))


# ---- movement series ------------------------------------------------------------------

def _daily(spark: SparkSession, root: str) -> DataFrame:
    return movement.daily_scans(daily_movement_rollup(spark, root))


def daily_throughput(spark: SparkSession, root: str, start: str = THROUGHPUT_START,
                     end: str = THROUGHPUT_END, site_code: str | None = None) -> DataFrame:
    """Movements per day from ``start`` to ``end``, of one site or of all."""
    t = _tables(spark, root)
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    # A local day lies within a day of its UTC date, so only these scans can count.
    log = t.scan_events.where((F.col("scanned_at_utc") >= F.date_sub(first, 1).cast("timestamp"))
                              & (F.col("scanned_at_utc") < F.date_add(last, 2).cast("timestamp")))
    places = t.locations if site_code is None else t.locations.where(
        F.upper(F.trim("site_code")) == site_code.strip().upper())
    roll = movement.daily_movement(log, t.tagged_units, t.products, places).where(
        F.col("business_date").between(first, last))
    return movement.daily_throughput(calendar.date_range(spark, start, end),
                                     movement.daily_scans(roll))


def throughput_kpis(spark: SparkSession, root: str, start: str = THROUGHPUT_START,
                    end: str = THROUGHPUT_END, site_code: str | None = None) -> DataFrame:
    return movement.throughput_kpis(daily_throughput(spark, root, start, end, site_code))


def movements_by_type_daily(spark: SparkSession, root: str) -> DataFrame:
    return movement.movements_by_type(_daily(spark, root))


def scans_trend_7day(spark: SparkSession, root: str) -> DataFrame:
    return movement.scans_trend_7day(_daily(spark, root))


def scans_vs_prior_week(spark: SparkSession, root: str) -> DataFrame:
    return movement.scans_vs_prior_week(_daily(spark, root))


def tons_by_category(spark: SparkSession, root: str) -> DataFrame:
    return movement.tons_by_category(daily_movement_rollup(spark, root))


# ---- exceptions -----------------------------------------------------------------------

def exceptions_by_type(spark: SparkSession, root: str) -> DataFrame:
    return exceptions.exceptions_by_type(_tables(spark, root).scan_exceptions)


def exceptions_last_24h(spark: SparkSession, root: str, as_of: str = EXCEPTIONS_AS_OF) -> DataFrame:
    return exceptions.exceptions_last_24h(_tables(spark, root).scan_exceptions, utc_literal(as_of))


def exception_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return exceptions.exception_rate_daily(t.scan_exceptions, daily_movement_rollup(spark, root))


def exception_report(spark: SparkSession, root: str, business_date: str = EXCEPTION_REPORT_DATE,
                     zone: str = EXCEPTION_REPORT_ZONE) -> DataFrame:
    t = _tables(spark, root)
    return exceptions.scan_exception_report(t.scan_exceptions, t.operators, t.stations,
                                            t.locations, business_date, zone)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audit.constraint_audit(t.scan_events, t.tagged_units, t.locations, t.deliveries,
                                  t.scan_exceptions, t.gps_pings, t.products)


# ---- deliveries and fleet -------------------------------------------------------------

def deliveries_view(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fleet.deliveries_view(t.deliveries, t.tagged_units, t.locations)


def delivery_measures(spark: SparkSession, root: str) -> DataFrame:
    return fleet.delivery_measures(deliveries_view(spark, root))


def route_table(spark: SparkSession, root: str) -> DataFrame:
    return fleet.route_table(deliveries_view(spark, root))


def trucks_on_delivery(spark: SparkSession, root: str) -> DataFrame:
    return fleet.trucks_on_delivery(_tables(spark, root).deliveries)


def gps_ping_ingest(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return fleet.gps_ping_ingest(t.gps_pings, t.deliveries, utc_literal(as_of))


def fleet_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return fleet.fleet_status(t.deliveries, gps_ping_ingest(spark, root, as_of), t.operators,
                              t.locations)


def delivery_route(spark: SparkSession, root: str, delivery_id: int | None = None,
                   as_of: str = AS_OF) -> DataFrame:
    """Trail of one delivery; by default the delivery with the most pings."""
    pings = gps_ping_ingest(spark, root, as_of)
    if delivery_id is None:
        top = (pings.where(F.col("delivery_id").isNotNull()).groupBy("delivery_id").count()
               .orderBy(F.col("count").desc(), "delivery_id").first())
        delivery_id = int(top["delivery_id"]) if top else -1
    return fleet.delivery_route(pings, delivery_id)


def route_legs(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return fleet.route_legs(gps_ping_ingest(spark, root, as_of))


def truck_latest_position(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return fleet.latest_positions(gps_ping_ingest(spark, root, as_of))


# ---- machines -------------------------------------------------------------------------

def machine_reading_ingest(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return telemetry.machine_reading_ingest(t.machine_readings, t.machines)


def schema_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all tables that break each rule of the schema."""
    return schema_rules.schema_audit(_tables(spark, root))


def machine_latest_readings(spark: SparkSession, root: str, n: int = telemetry.LATEST_READINGS) -> DataFrame:
    """The newest ``n`` readings of every machine, for live charts and for sending again."""
    return telemetry.latest_readings(machine_reading_ingest(spark, root), n)


def machine_hourly(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.machine_hourly(machine_reading_ingest(spark, root))


def machine_status(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return telemetry.machine_status(machine_reading_ingest(spark, root), t.machines, t.locations)


def machine_measures(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return telemetry.machine_measures(machine_hourly(spark, root), t.machines)


def temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.temperature_trend(machine_hourly(spark, root))


def machine_state_changes(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.machine_state_changes(machine_reading_ingest(spark, root))


def fault_streaks(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.fault_streaks(machine_reading_ingest(spark, root))


def fault_queue(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """What machine downtime costs: units, tons and hours that wait during each lasting fault."""
    t = _tables(spark, root)
    return downtime.fault_queue(fault_streaks(spark, root), location_stays(spark, root, as_of), t.machines,
                                t.tagged_units)


def temperature_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return telemetry.temperature_alerts(machine_reading_ingest(spark, root), t.machines)


# ---- scanner commands -----------------------------------------------------------------

def scan_code_classification(spark: SparkSession, root: str) -> DataFrame:
    return commands.scan_code_classification(_tables(spark, root).scan_commands)


def scan_command_cleaning(spark: SparkSession, root: str) -> DataFrame:
    return commands.clean_commands(_tables(spark, root).scan_commands).select(
        "command_seq", "action", "tag", "badge", "station", "location", "reference",
        "scanned_at", "request_error")


def scan_command_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return commands.scan_command_dedupe(_tables(spark, root).scan_commands)


def scan_reference_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return commands.scan_reference_resolution(t.scan_commands, t.operators, t.stations,
                                              t.locations, t.products)


def receive_command_validation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return commands.receive_command_validation(t.scan_commands, t.products)


def station_last_seen(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return commands.station_last_seen(t.scan_commands, t.stations)


def rfid_read_debounce(spark: SparkSession, root: str) -> DataFrame:
    return commands.rfid_read_debounce(_tables(spark, root).scan_commands)


def scan_command_replay(spark: SparkSession, root: str) -> DataFrame:
    """Answer of every scanner command replayed against the state the history leaves."""
    t = _tables(spark, root)
    return replay.replay_scan_commands(t.scan_commands, t.scan_events, t.scan_exceptions,
                                       t.tagged_units, t.products, t.locations, t.operators,
                                       t.stations)


def _replayed_yard(t: YardTables, scan_commands: DataFrame | None) -> yard_replay.YardReplay:
    return yard_replay.replay_yard_commands(
        scan_commands, t.delivery_commands, t.scan_events, t.tagged_units, t.deliveries, t.trucks,
        t.products, t.locations, t.operators, t.stations)


def delivery_command_replay(spark: SparkSession, root: str) -> DataFrame:
    """Answer of every truck command, applied in arrival order to the state the history leaves."""
    return _replayed_yard(_tables(spark, root), None).truck_answers


def yard_command_replay(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every unit's state after the scanner and truck commands of the feeds.

    Writes the tables scan_events, scan_exceptions and unit_state under ``store``.
    """
    t = _tables(spark, root)
    store = store or fresh_store(spark, "yard-state")
    done = _replayed_yard(t, t.scan_commands)
    yard_replay.replay_events(done, t.scan_commands).write.parquet(f"{store}/scan_events")
    yard_replay.replay_exceptions(done, t.scan_commands, t.products, t.locations, t.operators,
                                  t.stations).write.parquet(f"{store}/scan_exceptions")
    done.units.write.parquet(f"{store}/unit_state")
    return spark.read.parquet(f"{store}/unit_state")


# ---- lookups and board summaries ----------------------------------------------------

def scan_exception_lookup(spark: SparkSession, root: str, unresolved_only: bool = True,
                          top: int | None = None) -> DataFrame:
    """Open rejected scans, newest first, decoded for supervisor review."""
    t = _tables(spark, root)
    return lookups.scan_exception_lookup(t.scan_exceptions, t.operators, t.stations,
                                         t.locations, None, unresolved_only, top)


def fact_daily_movement(spark: SparkSession, root: str) -> DataFrame:
    return lookups.fact_daily_movement(daily_movement_rollup(spark, root))


def site_list(spark: SparkSession, root: str) -> DataFrame:
    return lookups.site_list(_tables(spark, root).locations)


def inventory_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return lookups.inventory_summary(current_inventory(spark, root, as_of), t.scan_exceptions)


# ---- job runs, stock history and load reconciliation ----------------------------------

def etl_health(spark: SparkSession, root: str, as_of: str = RUNS_AS_OF) -> DataFrame:
    """What is wrong with the incremental jobs, from their run log."""
    return job_runs.run_findings(_tables(spark, root).job_runs, utc_literal(as_of))


def recent_runs(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    return job_runs.newest_runs(_tables(spark, root).job_runs, top)


def stock_level_daily(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return stays.stock_level_daily(location_stays(spark, root, as_of), t.tagged_units, t.locations,
                                   utc_literal(as_of))


def delivery_shortages(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fleet.delivery_shortages(t.deliveries, t.scan_events, t.tagged_units)


def truck_map_points(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return fleet.truck_map_points(t.gps_pings, t.deliveries, t.trucks)
