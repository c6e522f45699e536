"""Display expressions used by boards and reports (text, bands, map projection)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTILIZATION_RED, UTILIZATION_AMBER = 1.0, 0.85


def age_text(seconds: Column) -> Column:
    """'42 s ago' under 90 s, minutes under 90 min, hours under 48 h, else days."""
    s = seconds.cast("double")
    return (F.when(s < 90, F.format_string("%d s ago", F.round(s).cast("long")))
            .when(s < 5400, F.format_string("%d min ago", F.round(s / 60).cast("long")))
            .when(s < 172800, F.format_string("%d h ago", F.round(s / 3600).cast("long")))
            .otherwise(F.format_string("%d d ago", F.round(s / 86400).cast("long"))))


def utilization_band(ratio: Column) -> Column:
    """Red at or above capacity, Amber from 85 percent, else Green (null stays null)."""
    return (F.when(ratio >= UTILIZATION_RED, "Red").when(ratio >= UTILIZATION_AMBER, "Amber")
            .when(ratio.isNotNull(), "Green"))


def item_place_text(status: Column, location_code: Column) -> Column:
    return (F.when(status == "InYard", F.concat(F.lit("at "), location_code))
            .when(status == "InTransit", F.lit("on a truck"))
            .otherwise(F.lit("out of the yard")))


def truck_card_text(on_delivery: Column, from_code: Column, to_code: Column) -> Column:
    return F.when(on_delivery, F.concat(F.lit("OnDelivery "), from_code, F.lit(" → "), to_code)) \
        .otherwise(F.lit("Idle"))


def project_xy(points: DataFrame, lat: str, lon: str, extent: DataFrame, width: float,
               height: float, pad: float) -> DataFrame:
    """Equirectangular fit of positions into a width x height canvas with padding.

    ``extent`` is a one-row DataFrame of min/max latitude and longitude
    (e.g. over all sites); it is cross-joined, so it must stay one row.
    """
    e = extent.select(F.col("min_lat").alias("_a"), F.col("max_lat").alias("_b"),
                      F.col("min_lon").alias("_c"), F.col("max_lon").alias("_d"))
    span_lat = F.greatest(F.col("_b") - F.col("_a"), F.lit(1e-9))
    span_lon = F.greatest(F.col("_d") - F.col("_c"), F.lit(1e-9))
    x = F.lit(pad) + (F.col(lon).cast("double") - F.col("_c")) / span_lon * (width - 2 * pad)
    y = F.lit(pad) + (F.col("_b") - F.col(lat).cast("double")) / span_lat * (height - 2 * pad)
    return points.crossJoin(F.broadcast(e)).withColumn("x", x).withColumn("y", y) \
        .drop("_a", "_b", "_c", "_d")
