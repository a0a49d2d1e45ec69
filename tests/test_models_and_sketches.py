"""Regression, sketches, forecast and clustering: checked against exact computations or held-out data."""

import datetime as dt
import math

import numpy as np
import pytest

from meteovisit.operators import sketches
from meteovisit.operators.payloads import hourly_weather_series
from meteovisit.plans import analytics
from meteovisit.plans.core import core_fact_frame
from meteovisit.sources.tables import LandingTables
from tests import brute_payloads as BP


def _lstsq(rows):
    y = np.array([r[0] for r in rows], dtype=float)
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    if np.linalg.matrix_rank(x) < 3 or y.min() == y.max():
        return None
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    return (*coef, 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean())))


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_regression_matches_numpy(spark, sf_mid, odd_dir, which):
    src = sf_mid if which == "mid" else odd_dir
    fact = core_fact_frame(LandingTables(spark, src)).collect()
    by_region = {}
    for r in fact:
        if r["tourists_total"] is not None and r["avg_temp_c"] is not None and r["precipitation_mm_sum"] is not None:
            by_region.setdefault(r["region"], []).append((r["tourists_total"], r["avg_temp_c"], r["precipitation_mm_sum"]))
    got = {r["region"]: r for r in analytics.visitor_weather_regression(spark, src).collect()}
    expected = {k: v for k, v in by_region.items() if len(v) >= 12}
    assert set(got) == set(expected)
    for region, rows in expected.items():
        fit = _lstsq(rows)
        g = got[region]
        assert g["n"] == len(rows)
        if fit is None:
            assert g["coef_temp"] is None
            continue
        for a, b in zip((g["intercept"], g["coef_temp"], g["coef_precip"], g["r2"]), fit):
            assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_quantiles_within_rank_tolerance(spark, sf_mid):
    payloads = LandingTables(spark, sf_mid).weather_payloads
    got = sketches.approx_hourly_temperature_quantiles(hourly_weather_series(payloads)).collect()
    groups = {}
    for (loc, day), r in BP.latest_valid(sf_mid).items():
        h = BP.hourly(r)
        for i, t in enumerate(h["time"]):
            if t is not None and t.startswith(day.isoformat()) and i < len(h["temperature_2m"]):
                v = h["temperature_2m"][i]
                if v is not None:
                    groups.setdefault((loc, dt.date(int(t[:4]), int(t[5:7]), 1)), []).append(v)
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["location_id"], r["month_start"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            # some rank of the value lies within 1% of n of the exact rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_days_within_five_percent(spark, sf_mid):
    got = {r["location_id"]: r["days_approx"] for r in analytics.approx_distinct_days_per_location(spark, sf_mid).collect()}
    exact = {}
    for (loc, day) in BP.valid_by_day(sf_mid):
        exact.setdefault(loc, set()).add(day)
    assert set(got) == set(exact)
    for loc, days in exact.items():
        assert abs(got[loc] - len(days)) <= 0.05 * len(days)


def test_heavy_hitters_cover_the_bounds(spark, sf_mid):
    rows = BP.rows(sf_mid)
    total = len(rows)
    counts = {}
    for r in rows:
        counts[r["location_id"]] = counts.get(r["location_id"], 0) + 1
    got = {r["location_id"]: r["approx_rows"] for r in analytics.heavy_hitter_locations(spark, sf_mid).collect()}
    for loc, n in counts.items():
        if n >= 0.05 * total:
            assert loc in got
        if n < 0.04 * total:
            assert loc not in got
    for loc, n in got.items():
        assert abs(n - counts[loc]) <= 0.01 * total


def test_heavy_hitters_with_one_location_holding_a_third(spark):
    # made-up responses: location 1 holds a third of all rows, the rest spread thinly
    rows = [(i, 1 if i % 3 == 0 else 100 + i % 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "payload_id long, location_id long")
    got = {r["location_id"]: r["approx_rows"] for r in sketches.heavy_hitter_locations(df).collect()}
    assert got == {1: 1000}
