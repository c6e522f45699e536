"""Exact and approximate dwell percentiles against a brute-force computation."""

from __future__ import annotations

import math

import numpy as np

from conftest import sf_dir
from yardsight.operators.quantiles import exact_percentile
from yardsight.plans import reports


def test_exact_percentile_matches_numpy_on_odd_groups(spark):
    rows = [("a", v) for v in (5.0, 1.0, 3.0, 3.0, 9.5)] + [("b", 2.0)] + \
           [("c", float(v)) for v in range(100)] + [("d", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.p for r in exact_percentile(df, ["k"], "v", 0.9, "p").collect()}
    for k in ("a", "b", "c"):
        vals = [v for kk, v in rows if kk == k and v is not None]
        assert math.isclose(got[k], float(np.percentile(vals, 90)), rel_tol=1e-12)
    assert "d" not in got


def test_approximate_quantiles_within_rank_tolerance(spark):
    root = sf_dir("sf0.01")
    stays = reports.location_stays(spark, root).where("not is_open")
    values: dict[int, list[float]] = {}
    for r in stays.select("location_id", "dwell_hours").collect():
        values.setdefault(r.location_id, []).append(float(r.dwell_hours))
    approx = reports.dwell_quantiles_approx(spark, root).collect()
    assert {r.location_id for r in approx} == set(values)
    for r in approx:
        vals = sorted(values[r.location_id])
        n = len(vals)
        assert r.closed_stays == n
        for q, got in ((0.5, r.p50_dwell_hours), (0.9, r.p90_dwell_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1e-9
