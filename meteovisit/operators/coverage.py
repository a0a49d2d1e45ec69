"""Gaps in the time series: missing weather days, missing visitor months, and interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month_spine(df: DataFrame, lo: str, hi: str) -> DataFrame:
    return df.select("region", F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month_start"))


def weather_coverage_gaps(weather_clean: DataFrame) -> DataFrame:
    """Region-months between each region's first and last observed month with fewer days than the month has."""
    counts = weather_clean.groupBy("region", "month_start").agg(F.count(F.lit(1)).alias("days_observed"))
    spans = counts.groupBy("region").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    spine = _month_spine(spans, "lo", "hi")
    j = spine.join(counts, ["region", "month_start"], "left").select(
        "region",
        "month_start",
        F.dayofmonth(F.last_day("month_start")).alias("days_in_month"),
        F.coalesce(F.col("days_observed"), F.lit(0)).cast("bigint").alias("days_observed"),
    )
    return j.withColumn("missing_days", (F.col("days_in_month") - F.col("days_observed")).cast("bigint")).filter(
        F.col("missing_days") > 0
    )


def visitor_coverage_gaps(tourism: DataFrame) -> DataFrame:
    """Months strictly inside each region's reported span that have no visitor row."""
    present = tourism.select("region", "month_start").distinct()
    spans = present.groupBy("region").agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    spine = _month_spine(spans, "lo", "hi").join(spans, "region").filter(
        (F.col("month_start") > F.col("lo")) & (F.col("month_start") < F.col("hi"))
    )
    return spine.select("region", "month_start").join(present, ["region", "month_start"], "left_anti")


def interpolate_missing_days(weather_clean: DataFrame) -> DataFrame:
    """Daily mean temperature on every day of each region's known span, gaps filled on a straight line.

    The nearest known days before and after are found in two levels: a
    window within each (region, month) - at most 31 rows - and, for days
    whose month has no known day on that side, a window over a month grid
    (one row per region-month of the span, bounded by the calendar, not by
    the data) that carries the last known day forward and the first known
    day backward.  No window spans a region's daily history.
    """
    known = weather_clean.filter(F.col("avg_temp_c").isNotNull()).select(
        "region", "dt", F.trunc("dt", "month").alias("month"), "avg_temp_c"
    )
    spans = known.groupBy("region").agg(F.min("dt").alias("lo"), F.max("dt").alias("hi"))
    days = spans.select("region", F.explode(F.sequence("lo", "hi")).alias("dt")).withColumn(
        "month", F.trunc("dt", "month")
    )
    grid = days.join(known.select("region", "dt", "avg_temp_c"), ["region", "dt"], "left")
    point = F.when(F.col("avg_temp_c").isNotNull(), F.struct(F.col("dt").alias("d"), F.col("avg_temp_c").alias("v")))
    in_month = Window.partitionBy("region", "month").orderBy("dt")
    local = grid.withColumn("point", point).select(
        "region",
        "dt",
        "month",
        "avg_temp_c",
        F.last("point", ignorenulls=True).over(in_month.rowsBetween(Window.unboundedPreceding, 0)).alias("prev_local"),
        F.first("point", ignorenulls=True).over(in_month.rowsBetween(0, Window.unboundedFollowing)).alias("next_local"),
    )
    known_point = F.struct(F.col("dt").alias("d"), F.col("avg_temp_c").alias("v"))
    per_month = known.groupBy("region", "month").agg(
        F.max_by(known_point, "dt").alias("last_known"),
        F.min_by(known_point, "dt").alias("first_known"),
    )
    month_grid = spans.select(
        "region", F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("month")
    ).join(per_month, ["region", "month"], "left")
    by_region = Window.partitionBy("region").orderBy("month")
    carries = month_grid.select(
        "region",
        "month",
        F.last("last_known", ignorenulls=True).over(by_region.rowsBetween(Window.unboundedPreceding, -1)).alias("carry_prev"),
        F.first("first_known", ignorenulls=True).over(by_region.rowsBetween(1, Window.unboundedFollowing)).alias("carry_next"),
    )
    j = local.join(carries, ["region", "month"], "left")
    prev = F.coalesce(F.col("prev_local"), F.col("carry_prev"))
    nxt = F.coalesce(F.col("next_local"), F.col("carry_next"))
    span = F.datediff(nxt.getField("d"), prev.getField("d"))
    filled = prev.getField("v") + (nxt.getField("v") - prev.getField("v")) * F.datediff(
        F.col("dt"), prev.getField("d")
    ) / span
    return j.select(
        "region",
        "dt",
        F.coalesce(F.col("avg_temp_c"), filled).alias("avg_temp_c"),
        F.col("avg_temp_c").isNull().alias("interpolated"),
    )
