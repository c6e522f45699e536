"""Business-day and elapsed-time expressions.

Sites store Windows zone names; Spark needs IANA ids, so every zone goes
through ``iana_zone`` first.  Elapsed times follow boundary-counting
semantics: the number of hour (or minute) boundaries crossed between two
instants, which differs from the rounded duration.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows time-zone names used by site records, and the IANA zone each means.
WINDOWS_TO_IANA = {
    "Central Standard Time": "America/Chicago",
    "Mountain Standard Time": "America/Denver",
    "Eastern Standard Time": "America/New_York",
    "W. Europe Standard Time": "Europe/Berlin",
    "AUS Eastern Standard Time": "Australia/Sydney",
}

# Plant zone used where a report keys rows to a fixed local date
# (machine hours, exception dates) instead of the site's own zone.
PLANT_ZONE = "America/Chicago"


def iana_zone(windows_name: Column) -> Column:
    """Map a Windows zone name column to its IANA id (null when unknown)."""
    pairs = []
    for k, v in WINDOWS_TO_IANA.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[windows_name]


def local_time(ts: Column, zone: Column | str) -> Column:
    """UTC instant rendered in a site zone (IANA id, literal or per-row column).

    A per-row zone column makes Spark resolve the zone for every row; the
    known site zones get one branch each with a literal zone, resolved once
    per task, and any other zone falls back to the per-row conversion.
    """
    if isinstance(zone, str):
        return F.from_utc_timestamp(ts, F.lit(zone))
    expr = None
    for iana in WINDOWS_TO_IANA.values():
        branch = F.from_utc_timestamp(ts, F.lit(iana))
        expr = F.when(zone == iana, branch) if expr is None else expr.when(zone == iana, branch)
    return expr.otherwise(F.from_utc_timestamp(ts, zone))


def local_date(ts: Column, zone: Column | str) -> Column:
    """Site-local calendar date of a UTC instant."""
    return F.to_date(local_time(ts, zone))


def date_key(d: Column) -> Column:
    """yyyymmdd as int."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def days_since(ts: Column, as_of: Column) -> Column:
    """Hour boundaries crossed between ts and as_of, integer-divided by 24."""
    a = F.unix_seconds(F.date_trunc("HOUR", ts))
    b = F.unix_seconds(F.date_trunc("HOUR", as_of))
    return ((b - a) / F.lit(86400)).cast("long").cast("int")


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from start to end (may be negative)."""
    a = F.unix_seconds(F.date_trunc("MINUTE", start))
    b = F.unix_seconds(F.date_trunc("MINUTE", end))
    return ((b - a) / F.lit(60)).cast("long")


def round_to_second(ts: Column) -> Column:
    """Round a timestamp half up to the whole second."""
    return F.date_trunc("SECOND", ts + F.expr("INTERVAL 500 MILLISECONDS"))


def utc_instant(value: str | dt.datetime) -> dt.datetime:
    """Parse 'YYYY-MM-DD HH:MM:SS' (or a naive datetime) as a UTC instant."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def utc_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    micros = int(utc_instant(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as double (microsecond precision)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
