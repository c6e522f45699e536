"""Declared schemas and typed readers for the yard tables.

Every table lives as ``<root>/<name>.parquet``.  Reads always use the
declared schema (never inference) so a drifting file fails fast instead
of silently changing types downstream.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _L, _S, _B = T.IntegerType(), T.LongType(), T.StringType(), T.BooleanType()
_TS, _D, _SH = T.TimestampType(), T.DoubleType(), T.ShortType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "locations": _schema(
        ("location_id", _I), ("site_id", _I), ("site_code", _S), ("site_name", _S),
        ("site_latitude", _dec(9, 6)), ("site_longitude", _dec(9, 6)), ("time_zone_id", _S),
        ("site_is_active", _B), ("location_code", _S), ("name", _S), ("location_type", _S),
        ("capacity_tons", _dec(9, 2)), ("is_active", _B)),
    "products": _schema(
        ("product_id", _I), ("product_code", _S), ("category", _S), ("description", _S),
        ("grade", _S), ("outer_diameter_in", _dec(7, 3)), ("wall_thickness_in", _dec(6, 3)),
        ("nominal_length_ft", _dec(7, 2)), ("weight_lbs_per_ft", _dec(9, 3))),
    "operators": _schema(
        ("operator_id", _I), ("badge_number", _S), ("display_name", _S), ("role", _S),
        ("is_active", _B), ("created_at_utc", _TS)),
    "stations": _schema(
        ("station_id", _I), ("station_code", _S), ("name", _S), ("device_type", _S),
        ("default_location_id", _I), ("is_active", _B)),
    "machines": _schema(
        ("machine_id", _I), ("machine_code", _S), ("name", _S), ("machine_type", _S),
        ("location_id", _I), ("modbus_unit_id", _SH), ("temp_warn_c", _dec(6, 1)),
        ("temp_alarm_c", _dec(6, 1)), ("is_active", _B)),
    "tagged_units": _schema(
        ("item_id", _L), ("tag_id", _S), ("product_id", _I), ("heat_number", _S),
        ("pieces", _I), ("total_length_ft", _dec(9, 2)), ("weight_lbs", _dec(12, 2)),
        ("created_at_utc", _TS)),
    "scan_events": _schema(
        ("event_id", _L), ("client_scan_id", _S), ("item_id", _L), ("event_type", _S),
        ("from_location_id", _I), ("to_location_id", _I), ("operator_id", _I),
        ("station_id", _I), ("delivery_id", _L), ("reference", _S), ("pieces", _I),
        ("weight_lbs", _dec(12, 2)), ("scanned_at_utc", _TS), ("received_at_utc", _TS)),
    "scan_exceptions": _schema(
        ("exception_id", _L), ("client_scan_id", _S), ("raw_tag", _S),
        ("attempted_action", _S), ("exception_type", _S), ("message", _S), ("item_id", _L),
        ("operator_id", _I), ("station_id", _I), ("location_id", _I),
        ("occurred_at_utc", _TS), ("resolved_at_utc", _TS), ("resolved_by", _S),
        ("published_at_utc", _TS)),
    "deliveries": _schema(
        ("delivery_id", _L), ("client_request_id", _S), ("truck_id", _L),
        ("driver_operator_id", _I), ("from_site_id", _I), ("to_site_id", _I), ("status", _S),
        ("departed_at_utc", _TS), ("arrived_at_utc", _TS), ("arrival_location_id", _I),
        ("item_ids", T.ArrayType(_L, True))),
    "gps_pings": _schema(
        ("ping_id", _L), ("truck_id", _L), ("latitude", _D), ("longitude", _D),
        ("speed_mph", _D), ("heading_deg", _I), ("recorded_at_utc", _TS),
        ("received_at_utc", _TS)),
    "machine_readings": _schema(
        ("machine_code", _S), ("recorded_at_utc", _TS), ("temperature_c", _D),
        ("status_code", _SH), ("cycle_count", _L), ("fault_code", _SH),
        ("received_at_utc", _TS)),
    "scan_commands": _schema(
        ("command_seq", _L), ("client_scan_id", _S), ("action", _S), ("raw_tag", _S),
        ("location_code", _S), ("operator_badge", _S), ("station_code", _S),
        ("reference", _S), ("product_code", _S), ("heat_number", _S), ("pieces", _I),
        ("length_ft", _dec(9, 2)), ("scanned_at_utc", _TS), ("received_at_utc", _TS)),
    "trucks": _schema(
        ("truck_id", _L), ("truck_code", _S), ("description", _S), ("max_payload_lbs", _dec(10, 0)),
        ("is_active", _B)),
    "delivery_commands": _schema(
        ("command_seq", _L), ("client_request_id", _S), ("action", _S), ("truck_code", _S),
        ("operator_badge", _S), ("from_site_code", _S), ("to_site_code", _S),
        ("raw_tags", T.ArrayType(_S, True)), ("location_code", _S), ("station_code", _S),
        ("occurred_at_utc", _TS), ("received_at_utc", _TS)),
    "job_runs": _schema(
        ("run_id", _L), ("process_name", _S), ("run_source", _S), ("status", _S),
        ("started_at_utc", _TS), ("ended_at_utc", _TS), ("rows_extracted", _L), ("rows_written", _L),
        ("affected_days", _I), ("error_message", _S)),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream: a single file, or a folder in which new files keep landing."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern the path may name a file or a folder; a plain one must be a folder.
    return reader.parquet(f"{table_path(root, name)[:-1]}[t]")


class YardTables:
    """Lazy, typed access to the yard tables under one folder.

    ``YardTables(spark, root).scan_events`` is a DataFrame over
    ``root/scan_events.parquet``; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def operators(self) -> DataFrame:
        return self.table("operators")

    @cached_property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @cached_property
    def machines(self) -> DataFrame:
        return self.table("machines")

    @cached_property
    def tagged_units(self) -> DataFrame:
        return self.table("tagged_units")

    @cached_property
    def scan_events(self) -> DataFrame:
        return self.table("scan_events")

    @cached_property
    def scan_exceptions(self) -> DataFrame:
        return self.table("scan_exceptions")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @cached_property
    def gps_pings(self) -> DataFrame:
        return self.table("gps_pings")

    @cached_property
    def machine_readings(self) -> DataFrame:
        return self.table("machine_readings")

    @cached_property
    def scan_commands(self) -> DataFrame:
        return self.table("scan_commands")

    @cached_property
    def delivery_commands(self) -> DataFrame:
        return self.table("delivery_commands")

    @cached_property
    def trucks(self) -> DataFrame:
        return self.table("trucks")

    @cached_property
    def job_runs(self) -> DataFrame:
        return self.table("job_runs")
