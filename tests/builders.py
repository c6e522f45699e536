"""Small hand-built yard tables for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from yardsight.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def locations(spark: SparkSession) -> DataFrame:
    def loc(i, site, code, zone, ltype="Rack", cap="100.00", active=True):
        return dict(location_id=i, site_id=site, site_code=f"S{site}", site_name=f"Site {site}",
                    site_latitude=Decimal("29.000000"), site_longitude=Decimal("-95.000000"),
                    time_zone_id=zone, site_is_active=True, location_code=code, name=code,
                    location_type=ltype, capacity_tons=Decimal(cap) if cap else None,
                    is_active=active)
    return frame(spark, "locations", [
        loc(1, 1, "S1-DOCK", "Central Standard Time", "Dock"),
        loc(2, 1, "S1-RACK", "Central Standard Time", "Rack", None),
        loc(3, 2, "S2-BAY", "W. Europe Standard Time", "Bay", "50.00"),
    ])


def products(spark: SparkSession) -> DataFrame:
    return frame(spark, "products", [
        dict(product_id=1, product_code="PIPE-1", category="Pipe", description="pipe",
             grade="X52", nominal_length_ft=Decimal("40.00"), weight_lbs_per_ft=Decimal("10.500")),
        dict(product_id=2, product_code="BEAM-1", category="Beam", description="beam",
             grade="A572", nominal_length_ft=Decimal("20.00"), weight_lbs_per_ft=Decimal("3.250")),
    ])


def units(spark: SparkSession) -> DataFrame:
    return frame(spark, "tagged_units", [
        dict(item_id=10, tag_id="BX10", product_id=1, heat_number="H1", pieces=2,
             total_length_ft=Decimal("80.00"), weight_lbs=Decimal("1000.00"),
             created_at_utc=ts("2025-03-01 00:00:00")),
        dict(item_id=11, tag_id="BX11", product_id=2, heat_number="H2", pieces=1,
             total_length_ft=Decimal("20.00"), weight_lbs=Decimal("65.00"),
             created_at_utc=ts("2025-03-01 00:00:00")),
        dict(item_id=12, tag_id="BX12", product_id=1, heat_number="H1", pieces=1,
             total_length_ft=Decimal("40.00"), weight_lbs=Decimal("420.00"),
             created_at_utc=ts("2025-03-01 00:00:00")),
    ])


def event(eid, item, etype, frm, to, scanned, received=None, op=7, weight="1000.00"):
    return dict(event_id=eid, client_scan_id=f"c{eid}", item_id=item, event_type=etype,
                from_location_id=frm, to_location_id=to, operator_id=op, station_id=1,
                delivery_id=None, reference=None, pieces=1, weight_lbs=Decimal(weight),
                scanned_at_utc=ts(scanned), received_at_utc=ts(received or scanned))


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, "scan_events", rows)


def operators_frame(spark: SparkSession) -> DataFrame:
    return frame(spark, "operators", [
        dict(operator_id=7, badge_number="1001", display_name="Test Operator", role="Operator",
             is_active=True, created_at_utc=ts("2025-01-01 00:00:00")),
        dict(operator_id=8, badge_number="1002", display_name="Idle Operator", role="Driver",
             is_active=False, created_at_utc=ts("2025-01-01 00:00:00")),
    ])


def stations_frame(spark: SparkSession) -> DataFrame:
    return frame(spark, "stations", [
        dict(station_id=1, station_code="HH-01", name="handheld", device_type="Handheld",
             default_location_id=1, is_active=True),
        dict(station_id=2, station_code="HH-OLD", name="retired", device_type="Handheld",
             default_location_id=None, is_active=False),
    ])


def command(seq, action, raw_tag, location=None, badge="1001", station="HH-01", csid=None,
            scanned=None, received="2025-03-10 12:00:00", product=None, heat=None, pieces=None,
            length=None):
    return dict(command_seq=seq, client_scan_id=csid or f"id-{seq}", action=action,
                raw_tag=raw_tag, location_code=location, operator_badge=badge,
                station_code=station, reference=None, product_code=product,
                heat_number=heat, pieces=pieces,
                length_ft=Decimal(length) if length is not None else None,
                scanned_at_utc=ts(scanned) if scanned else None, received_at_utc=ts(received))


def commands_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, "scan_commands", rows)


def exceptions_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, "scan_exceptions", rows)
