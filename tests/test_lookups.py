"""Board labels, tag-list cleaning and lookups."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import locations
from yardsight.functions.labels import age_text, item_place_text, project_xy, utilization_band
from yardsight.operators.lookups import clean_tag_list, site_list


def test_age_text_and_bands(spark):
    df = spark.createDataFrame([(30.0, 0.5), (600.0, 0.9), (7200.0, 1.2), (400000.0, None)],
                               "s double, r double")
    got = [(r.a, r.b) for r in df.select(age_text(F.col("s")).alias("a"),
                                         utilization_band(F.col("r")).alias("b")).collect()]
    assert got == [("30 s ago", "Green"), ("10 min ago", "Amber"), ("2 h ago", "Red"),
                   ("5 d ago", None)]


def test_item_place_text(spark):
    df = spark.createDataFrame([("InYard", "R1"), ("InTransit", None), ("CheckedOut", None)],
                               "s string, c string")
    got = [r.t for r in df.select(item_place_text(F.col("s"), F.col("c")).alias("t")).collect()]
    assert got == ["at R1", "on a truck", "out of the yard"]


def test_clean_tag_list_limits_and_dedupes(spark):
    df = spark.createDataFrame([([" bx1", "BX1", "", "bx2"],), ([f"T{i}" for i in range(201)],)],
                               "tags array<string>")
    got = df.select(clean_tag_list(F.col("tags"), 200).alias("c")).collect()
    assert got[0].c.tags == ["BX1", "BX2"] and got[0].c.error is None
    assert got[1].c.error == "A delivery can carry at most 200 tags."


def test_site_list_starts_with_all(spark):
    assert [r.site_code for r in site_list(locations(spark)).collect()] == ["ALL", "S1", "S2"]


def test_project_xy_corners(spark):
    pts = spark.createDataFrame([(10.0, 20.0), (0.0, 0.0)], "lat double, lon double")
    ext = spark.createDataFrame([(0.0, 10.0, 0.0, 20.0)],
                                "min_lat double, max_lat double, min_lon double, max_lon double")
    got = [(r.x, r.y) for r in project_xy(pts, "lat", "lon", ext, 100, 50, 5).collect()]
    assert got == [(95.0, 5.0), (5.0, 45.0)]


def test_session_lookup_needs_active_badge_and_station(spark):
    from builders import operators_frame, stations_frame
    from yardsight.operators.lookups import session_lookup
    ok = session_lookup(operators_frame(spark), stations_frame(spark), locations(spark),
                        " 1001 ", "hh-01").collect()
    assert [(r.operator_id, r.station_id, r.default_location_code) for r in ok] == [
        (7, 1, "S1-DOCK")]
    assert session_lookup(operators_frame(spark), stations_frame(spark), locations(spark),
                          "1002", "HH-01").count() == 0
    assert session_lookup(operators_frame(spark), stations_frame(spark), locations(spark),
                          "1001", "HH-OLD").count() == 0
