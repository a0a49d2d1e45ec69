"""Dimensions of the monthly star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteovisit.functions.calendar import month_name, season


def month_bounds(fact: DataFrame) -> DataFrame:
    """First days of the earliest and latest months of the fact (one row; NULLs when empty)."""
    return fact.agg(
        F.trunc(F.min("month_start"), "month").alias("first_month"),
        F.trunc(F.max("month_start"), "month").alias("last_month"),
    )


def month_spine(bounds: DataFrame) -> DataFrame:
    """Every month from ``first_month`` to ``last_month`` inclusive; NULL bounds give no rows."""
    return bounds.filter(F.col("first_month").isNotNull()).select(
        F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month_start")
    )


def dim_date(fact: DataFrame, month_names=None) -> DataFrame:
    """Month dimension over the fact's whole span, gaps included."""
    spine = month_spine(month_bounds(fact))
    m = F.month("month_start")
    return spine.select(
        "month_start",
        F.year("month_start").alias("year"),
        month_name(m, month_names).alias("month_name"),
        m.alias("month_num"),
        season(m).alias("season"),
    )


def dim_region(fact: DataFrame) -> DataFrame:
    """Distinct regions of the fact, compared exactly; a NULL region would be kept."""
    return fact.select("region").distinct()


def dim_weather_bins(bins: DataFrame) -> DataFrame:
    """The hand-kept temperature bins, every row kept (repeats are for the checks to report)."""
    return bins.select("bin_name", "t_min", "t_max")
