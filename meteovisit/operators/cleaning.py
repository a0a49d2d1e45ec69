"""Cleaning the staging tables into the core layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteovisit.functions.calendar import month_start, temp_bucket
from meteovisit.operators.dedup import latest_per_key

# The home region: staging visitor rows without a region belong to it.
DEFAULT_REGION = "Zavilmi"

WEATHER_MEASURES = [
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
    "humidity_avg",
    "wind_speed_avg_ms",
    "precipitation_mm",
]


def conform_types(df: DataFrame, schema) -> DataFrame:
    """Cast every column named in ``schema`` to its declared type (dates through ``to_date``), in schema order."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "date":
            cols.append(F.to_date(c).alias(field.name))
        else:
            cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def clean_weather_daily(weather_daily: DataFrame, null_label: str = "20_plus", also_by: Sequence[str] = ()) -> DataFrame:
    """One row per (region, dt), and per value of the ``also_by`` columns, the latest load winning.

    NULL precipitation becomes 0.0; other NULLs stay.  Adds ``month_start``,
    ``year``, ``month`` and ``temp_bucket`` (NULL temperatures fall into
    ``null_label``).  ``loaded_at`` is dropped.
    """
    latest = latest_per_key(weather_daily, ["region", "dt", *also_by], [F.col("loaded_at").desc()])
    return latest.select(
        "region",
        "dt",
        "avg_temp_c",
        "min_temp_c",
        "max_temp_c",
        "humidity_avg",
        "wind_speed_avg_ms",
        F.coalesce(F.col("precipitation_mm"), F.lit(0.0)).alias("precipitation_mm"),
        month_start(F.col("dt")).alias("month_start"),
        F.year("dt").alias("year"),
        F.month("dt").alias("month"),
        temp_bucket(F.col("avg_temp_c"), null_label).alias("temp_bucket"),
        *also_by,
    )


def share(part: str, total: str):
    """``part / total`` as an unrounded double when total > 0 and part is known, else NULL."""
    return F.when((F.col(total) > 0) & F.col(part).isNotNull(), F.col(part) / F.col(total))


def clean_tourism_monthly(
    tourism_monthly: DataFrame, default_region: str = DEFAULT_REGION, also_by: Sequence[str] = ()
) -> DataFrame:
    """One row per (region, period_month, ``also_by`` columns) after NULL regions become ``default_region``.

    The latest load wins.  Adds ``month_start`` (the period month itself),
    ``year``, ``month`` and the female and male shares of the total.
    """
    filled = tourism_monthly.withColumn("__had_region", F.col("region").isNotNull()).withColumn(
        "region", F.coalesce(F.col("region"), F.lit(default_region))
    )
    # rows tied on loaded_at are copies; the extra terms only make the pick deterministic
    latest = latest_per_key(
        filled,
        ["region", "period_month", *also_by],
        [
            F.col("loaded_at").desc(),
            F.col("__had_region").desc(),
            F.col("tourists_total").desc(),
            F.col("female_count").desc_nulls_last(),
            F.col("male_count").desc_nulls_last(),
        ],
    )
    return latest.select(
        "period_month",
        "region",
        "tourists_total",
        "female_count",
        "male_count",
        F.col("period_month").alias("month_start"),
        F.year("period_month").alias("year"),
        F.month("period_month").alias("month"),
        share("female_count", "tourists_total").alias("female_share"),
        share("male_count", "tourists_total").alias("male_share"),
        *also_by,
    )
