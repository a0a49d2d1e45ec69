"""Snapshots, borrowed weather, cluster profiles and the forecast backtest against plain statements of their rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meteovisit.operators import cleaning, rollups
from meteovisit.plans import analytics, core
from meteovisit.sources.tables import LandingTables
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def src(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_snapshots_equal_the_fact_of_rows_loaded_by_then(spark, src):
    t = LandingTables(spark, src)
    got = analytics.fact_year_end_snapshots(spark, src).collect()
    years = sorted({r["loaded_at"].year for df in (t.tourism_monthly, t.weather_daily) for r in df.select("loaded_at").collect()})
    for year in (years[0], years[len(years) // 2], years[-1]):
        loaded = F.col("loaded_at") < F.lit(dt.datetime(year + 1, 1, 1))
        weather = rollups.weather_monthly(cleaning.clean_weather_daily(t.weather_daily.where(loaded)))
        fact = rollups.mart_fact(rollups.core_fact(cleaning.clean_tourism_monthly(t.tourism_monthly.where(loaded)), weather))
        assert_same_rows([r[1:] for r in got if r["snapshot_year"] == year], fact.collect())
    assert {r["snapshot_year"] for r in got} <= set(range(years[0], years[-1] + 1))


def test_missing_weather_comes_from_the_nearest_location(spark, src):
    t = LandingTables(spark, src)
    weather = {(r["region"], r["month_start"]): r for r in core.weather_monthly_frame(t).collect()}
    places = {}
    for r in sorted(t.locations.collect(), key=lambda r: r["location_id"]):
        places.setdefault(r["region"], r)

    def distance(a, b):
        f, g = math.radians(a["latitude"]), math.radians(b["latitude"])
        h = math.sin((f - g) / 2) ** 2 + math.cos(f) * math.cos(g) * math.sin(math.radians(a["longitude"] - b["longitude"]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    expected = []
    for r in core.mart_fact_frame(t).collect():
        donor = (None, None)
        values = tuple(r[3:])
        if (r["region"], r["month_start"]) not in weather and r["region"] in places:
            options = [(distance(places[r["region"]], places[w["region"]]), places[w["region"]]["location_id"], w)
                       for w in weather.values()
                       if w["month_start"] == r["month_start"] and w["avg_temp_c"] is not None
                       and w["region"] != r["region"] and w["region"] in places]
            if options:
                far, _, w = min(options, key=lambda o: o[:2])
                donor, values = (w["region"], far), tuple(w[2:])
        expected.append((*r[:3], *values, *donor))
    got = analytics.fact_with_nearest_weather(spark, src).collect()
    assert any(r["donor_region"] for r in got)
    assert_same_rows(got, expected)


def test_cluster_profiles_keep_the_sum_of_normals(spark, sf_small):
    t = LandingTables(spark, sf_small)
    got = analytics.climate_cluster_profiles(spark, sf_small).collect()
    normals = core.weather_monthly_frame(t).where("avg_temp_c IS NOT NULL").groupBy("region", F.month("month_start").alias("m")).agg(
        F.avg("avg_temp_c").alias("t"), F.avg("precipitation_mm_sum").alias("p")).join(t.locations, "region").collect()
    for m in range(12):
        mine = [r for r in normals if r["m"] == m + 1]
        assert sum(r["monthly_locations"][m] for r in got) == len(mine)
        for column, value in (("monthly_temp_c", "t"), ("monthly_precipitation_mm", "p")):
            total = sum(r[column][m] * r["monthly_locations"][m] for r in got if r["monthly_locations"][m])
            assert total == pytest.approx(sum(r[value] for r in mine))
