"""Analytical jobs over the clean tables, the core fact and the weather archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteovisit.operators import analytics as an
from meteovisit.operators import coverage as cv
from meteovisit.operators import models as md
from meteovisit.operators import payloads as pl
from meteovisit.operators import rollups
from meteovisit.operators import sketches as sk
from meteovisit.operators.neighbours import fact_with_nearest_weather as nearest_weather
from meteovisit.operators.snapshots import fact_year_end_snapshots as year_end_snapshots
from meteovisit.plans.core import core_fact_frame, mart_fact_tourism_weather, tourism_clean_frame, weather_clean_frame, weather_monthly_frame
from meteovisit.sources.tables import LandingTables
from meteovisit.sources.warehouse import Warehouse


def _t(spark: SparkSession, source_dir: str) -> LandingTables:
    return LandingTables(spark, source_dir)


# ------------------------------------------------------------------ visitors
def visitors_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors and mean temperature per region and season, over all years."""
    return an.visitors_by_season(core_fact_frame(_t(spark, source_dir)))


def visitors_by_temp_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors per region in cold and warm months (by monthly temperature bucket)."""
    return an.visitors_by_temp_bucket(core_fact_frame(_t(spark, source_dir)))


def visitor_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year change in monthly visitors per region."""
    return an.visitor_yoy_growth(tourism_clean_frame(_t(spark, source_dir)))


def seasonal_visitor_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical visitors per calendar month per region, with a seasonality index."""
    return an.seasonal_visitor_profile(tourism_clean_frame(_t(spark, source_dir)))


def rolling_visitors_12m(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month visitor totals per region and month."""
    return an.rolling_visitors_12m(tourism_clean_frame(_t(spark, source_dir)))


def top_regions_by_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten regions with the most visitors in each year."""
    return an.top_regions_by_visitors(tourism_clean_frame(_t(spark, source_dir)))


def visitor_share_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's share of the year's visitors across all regions."""
    return an.visitor_share_by_region(tourism_clean_frame(_t(spark, source_dir)))


def gender_share_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Female share of visitors per region and year."""
    return an.gender_share_trends(tourism_clean_frame(_t(spark, source_dir)))


def visitor_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months without visitor figures inside each region's reported span."""
    return cv.visitor_coverage_gaps(tourism_clean_frame(_t(spark, source_dir)))


# ------------------------------------------------------------------- weather
def monthly_weather_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days observed, rainy days, extremes and days per temperature bucket, per region and month."""
    return an.monthly_weather_detail(weather_clean_frame(_t(spark, source_dir)))


def daily_weather_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hottest, coldest and wettest day per region and year."""
    return an.daily_weather_extremes(weather_clean_frame(_t(spark, source_dir)))


def temperature_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region-month's temperature against the region's usual for that calendar month."""
    return an.temperature_anomalies(weather_monthly_frame(_t(spark, source_dir)))


def weather_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region-months with missing days of weather."""
    return cv.weather_coverage_gaps(weather_clean_frame(_t(spark, source_dir)))


def interpolate_missing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean temperature with missing days filled by straight-line interpolation."""
    return cv.interpolate_missing_days(weather_clean_frame(_t(spark, source_dir)))


# ------------------------------------------------------------------- both
def weather_visitor_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, how strongly monthly visitors move with temperature and rainfall."""
    return an.weather_visitor_correlation(core_fact_frame(_t(spark, source_dir)))


def region_month_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete region-by-month panel of visitors and weather, keeping one-sided months."""
    t = _t(spark, source_dir)
    return an.region_month_panel(tourism_clean_frame(t), weather_monthly_frame(t))


def visitor_weather_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, visitors as a straight-line function of temperature and rainfall."""
    return md.visitor_weather_regression(core_fact_frame(_t(spark, source_dir)))


def visitor_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next three months' visitors per region from seasonal history, recent level and normal weather."""
    t = _t(spark, source_dir)
    return md.visitor_forecast(tourism_clean_frame(t), weather_monthly_frame(t))


def visitor_forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of the visitor forecast per region, on the last twelve months held out."""
    t = _t(spark, source_dir)
    return md.visitor_forecast_accuracy(tourism_clean_frame(t), weather_monthly_frame(t))


def fact_with_nearest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart fact, with missing weather taken from the nearest location that has some."""
    t = _t(spark, source_dir)
    wh = Warehouse(spark)
    weather = wh.publish_table(weather_monthly_frame(t), "core", "weather_monthly").read(spark)
    fact = wh.publish_table(rollups.mart_fact(rollups.core_fact(tourism_clean_frame(t), weather)), "marts", "fact_tourism_weather").read(spark)
    return nearest_weather(fact, weather, t.locations)


def fact_year_end_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart fact as it stood at the end of each year, before later corrections."""
    t = _t(spark, source_dir)
    return year_end_snapshots(t.tourism_monthly, t.weather_daily)


def _clusters(t: LandingTables) -> DataFrame:
    profiles = Warehouse(t.spark).publish_table(md.climate_profiles(weather_clean_frame(t)), "core", "climate_profiles")
    return md.climate_clusters(profiles.read(t.spark), t.locations)


def climate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations grouped by similar monthly climate profiles."""
    return _clusters(_t(spark, source_dir))


def climate_cluster_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mean temperature and precipitation of each climate group in every calendar month."""
    t = _t(spark, source_dir)
    return md.climate_cluster_profiles(_clusters(t), weather_monthly_frame(t))


# --------------------------------------------------------------- archive
def approx_hourly_temperature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly temperature per location and month."""
    return sk.approx_hourly_temperature_quantiles(pl.hourly_weather_series(_t(spark, source_dir).weather_payloads))


def approx_distinct_days_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct days with a usable response per location."""
    return sk.approx_distinct_days_per_location(_t(spark, source_dir).weather_payloads)


def heavy_hitter_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations receiving an outsized share (at least 5%) of all weather responses."""
    return sk.heavy_hitter_locations(_t(spark, source_dir).weather_payloads)


def season_adjusted_weather_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a warmer or wetter month than usual does to visitor numbers, per season."""
    return an.season_adjusted_weather_effect(mart_fact_tourism_weather(spark, source_dir))


def weather_adjusted_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors that unusual weather brought or cost each region and month, and the figure in usual weather."""
    return an.weather_adjusted_visitors(mart_fact_tourism_weather(spark, source_dir))


def implausible_visitor_figures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor figures that are probably errors, such as a lost digit, before they reach the dashboards."""
    return an.implausible_visitor_figures(tourism_clean_frame(_t(spark, source_dir)))
