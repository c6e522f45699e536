"""Weights, utilisation, ageing and alert-level expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LBS_PER_TON = 2000


def lbs_to_tons(lbs: Column, scale: int = 3, precision: int = 12) -> Column:
    """Pounds to short tons, rounded half up to ``scale`` places (exact decimal)."""
    tons = lbs / F.lit(LBS_PER_TON).cast("decimal(4,0)")
    return F.round(tons, scale).cast(f"decimal({precision},{scale})")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when either is null or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# Ageing buckets of days since last movement: (upper bound exclusive, label, sort).
AGING_BUCKETS = [(7, "0-6 days", 1), (30, "7-29 days", 2), (90, "30-89 days", 3)]
AGING_LAST = ("90+ days", 4)


def aging_bucket(days: Column) -> Column:
    expr = None
    for bound, label, _ in AGING_BUCKETS:
        expr = (F.when(days < bound, label) if expr is None
                else expr.when(days < bound, label))
    return expr.otherwise(AGING_LAST[0])


def aging_bucket_sort(days: Column) -> Column:
    expr = None
    for bound, _, sort in AGING_BUCKETS:
        expr = (F.when(days < bound, sort) if expr is None
                else expr.when(days < bound, sort))
    return expr.otherwise(AGING_LAST[1])


def overdue_severity(days: Column, threshold: int) -> Column:
    return F.when(days >= 2 * threshold, "Critical").otherwise("Overdue")


def temperature_level(temp: Column, warn: Column, alarm: Column) -> Column:
    """Alarm at or above the alarm limit, Warning at or above warn, else Normal.

    A null temperature or a null limit never triggers its level.
    """
    return (F.when(temp.isNotNull() & alarm.isNotNull() & (temp >= alarm), "Alarm")
            .when(temp.isNotNull() & warn.isNotNull() & (temp >= warn), "Warning")
            .otherwise("Normal"))


def temperature_percent(temp: Column, alarm: Column) -> Column:
    """temp / alarm x 100 clamped to 0..100; 0 without a positive alarm limit."""
    pct = temp.cast("double") / alarm.cast("double") * 100.0
    return (F.when(alarm.isNull() | (alarm <= 0) | temp.isNull(), F.lit(0.0))
            .otherwise(F.least(F.greatest(pct, F.lit(0.0)), F.lit(100.0))))


# Machine status codes reported by controllers and their names.
MACHINE_STATUS_NAMES = {0: "Offline", 1: "Idle", 2: "Running", 3: "Fault", 4: "Maintenance"}


def status_name(code: Column, unknown: str | None = None) -> Column:
    expr = None
    for k, v in MACHINE_STATUS_NAMES.items():
        expr = F.when(code == k, v) if expr is None else expr.when(code == k, v)
    return expr.otherwise(F.lit(unknown)) if unknown is not None else expr


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` places, judged on the scaled value.

    ``bround`` on a double rounds its shortest decimal rendering, which
    turns values just above a tie (32.0017045000000024...) into ties.
    Scaling first (x * 10^digits), rounding to an integer half-even and
    scaling back decides on the binary value, as device-side code does.
    """
    scale = float(10 ** digits)
    return F.bround(x * F.lit(scale), 0) / F.lit(scale)


def exact_tons(lbs: Column) -> Column:
    """Summed pounds as tons, rounded half up to three places."""
    return F.round(lbs.cast("decimal(24,2)") * F.lit(0.0005).cast("decimal(5,4)"), 3).cast("decimal(22,3)")
