"""Approximate summaries of the weather archive: quantiles, distinct days and heavy hitters.

All three are mergeable aggregates, computed per task before the shuffle,
so a location holding a large share of the rows costs one small partial
state per task rather than one large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteovisit.functions.calendar import utc_date
from meteovisit.functions.payloads import is_valid

QUANTILES = [0.1, 0.5, 0.9]


def approx_hourly_temperature_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly temperature per location and UTC month.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose rank error
    is at most ``1 / accuracy`` of the group size; ``n`` is exact.
    """
    rows = hourly.filter(F.col("temperature_2m").isNotNull()).withColumn(
        "month_start", F.trunc(utc_date(F.col("obs_time")), "month")
    )
    g = rows.groupBy("location_id", "month_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature_2m", QUANTILES, accuracy).alias("q"),
    )
    return g.select(
        "location_id",
        "month_start",
        "n",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def approx_distinct_days_per_location(payloads: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct requested days with a valid response, per location."""
    valid = payloads.filter(is_valid(F.col("http_status"), F.col("body")))
    return valid.groupBy("location_id").agg(F.approx_count_distinct("start_date", rsd).alias("days_approx"))


def heavy_hitter_locations(payloads: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Locations with at least ``min_share`` of all response rows (repeats included).

    Counting per location is a partial aggregate, so the shuffle carries one
    row per location and task; the total is a scalar subquery over those
    counts.  The counts are exact, which is within any error bound.
    """
    counts = payloads.groupBy("location_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.select(F.sum("approx_rows")).scalar()
    return counts.filter(F.col("approx_rows") >= total * F.lit(min_share))
