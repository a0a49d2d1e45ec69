"""Monthly weather and the two fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORE_FACT_COLUMNS = [
    "month_start",
    "region",
    "tourists_total",
    "female_count",
    "male_count",
    "female_share",
    "male_share",
    "avg_temp_c",
    "humidity_avg",
    "wind_speed_avg_ms",
    "precipitation_mm_sum",
]

MART_FACT_COLUMNS = [
    "month_start",
    "region",
    "tourists_total",
    "avg_temp_c",
    "humidity_avg",
    "wind_speed_avg_ms",
    "precipitation_mm_sum",
]


def stg_weather(weather_clean: DataFrame) -> DataFrame:
    """The staging weather view: clean daily weather less ``year`` and ``month``."""
    return weather_clean.drop("year", "month")


def stg_tourism(tourism_clean: DataFrame) -> DataFrame:
    """The staging visitor view: month, region, total, year and month number."""
    return tourism_clean.select("month_start", "region", "tourists_total", "year", "month")


def weather_monthly(weather_clean: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """One row per (keys, month_start) with at least one day.

    Means of the daily mean temperature, humidity and wind skip NULLs and
    are unweighted; precipitation is summed.  A partial aggregate runs
    before the shuffle, so a region with many days only sends one row per
    month from each task.
    """
    return weather_clean.groupBy(*keys, "month_start").agg(
        F.avg("avg_temp_c").alias("avg_temp_c"),
        F.avg("humidity_avg").alias("humidity_avg"),
        F.avg("wind_speed_avg_ms").alias("wind_speed_avg_ms"),
        F.sum("precipitation_mm").alias("precipitation_mm_sum"),
    )


def core_fact(tourism_clean: DataFrame, monthly_weather: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """Clean visitor months left-joined to monthly weather on (keys, month_start).

    Months without weather keep NULL measures; weather-only months are
    dropped.  Both inputs are already one row per key, so the join neither
    multiplies rows nor needs a broadcast: Spark reuses the hash
    partitioning of the two aggregates for a sort-merge join, and adaptive
    execution switches to a broadcast when a side turns out small.
    """
    joined = tourism_clean.join(monthly_weather, [*keys, "month_start"], "left")
    return joined.select(*CORE_FACT_COLUMNS)


def mart_fact(core: DataFrame) -> DataFrame:
    """The core fact narrowed to the seven mart columns."""
    return core.select(*MART_FACT_COLUMNS)
