"""The mart fact as it stood at earlier dates, rebuilt from load times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteovisit.functions.calendar import utc_date
from meteovisit.operators.cleaning import clean_tourism_monthly, clean_weather_daily

AVERAGED = ["avg_temp_c", "humidity_avg", "wind_speed_avg_ms"]


def _valid_years(versions: DataFrame, keys: list[str], last_year: int | None) -> DataFrame:
    """Add ``until_year``: the last year's end at which a version, loaded in ``from_year``, was the latest of its key."""
    following = F.lead("from_year").over(Window.partitionBy(*keys).orderBy("from_year"))
    return versions.withColumn("until_year", F.coalesce(following - 1, F.lit(last_year).cast("int")))


def fact_year_end_snapshots(tourism_monthly: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """One mart fact per (UTC) year of loading, from the rows loaded by the end of that year.

    Rows are cleaned once per load year.  Days that were valid over the same
    years are summed up before they are repeated for each of these years, so
    the daily table is read and shuffled once, not once per snapshot.
    """
    loads = tourism_monthly.select("loaded_at").unionAll(weather_daily.select("loaded_at"))
    last_year = loads.agg(F.year(utc_date(F.max("loaded_at")))).first()[0]
    stamped = lambda df: df.withColumn("from_year", F.year(utc_date(F.col("loaded_at"))))
    each_year = F.explode(F.sequence("from_year", "until_year")).alias("snapshot_year")

    visitors = _valid_years(clean_tourism_monthly(stamped(tourism_monthly), also_by=["from_year"]), ["region", "month_start"], last_year)
    days = _valid_years(clean_weather_daily(stamped(weather_daily), also_by=["from_year"]), ["region", "dt"], last_year)
    spans = days.groupBy("region", "month_start", "from_year", "until_year").agg(
        *[F.sum(c).alias(c) for c in AVERAGED], *[F.count(c).alias(f"n_{c}") for c in AVERAGED],
        F.sum("precipitation_mm").alias("precipitation_mm_sum"))
    weather = spans.select("*", each_year).groupBy("region", "month_start", "snapshot_year").agg(
        *[F.try_divide(F.sum(c), F.sum(f"n_{c}")).alias(c) for c in AVERAGED],
        F.sum("precipitation_mm_sum").alias("precipitation_mm_sum"))
    return visitors.select("month_start", "region", "tourists_total", each_year).join(
        weather, ["region", "month_start", "snapshot_year"], "left").select(
        "snapshot_year", "month_start", "region", "tourists_total", *AVERAGED, "precipitation_mm_sum")
