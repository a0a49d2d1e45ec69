"""Calendar attributes: month names, seasons, temperature buckets and UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January to December.
ENGLISH_MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Meteorological seasons of the northern hemisphere, by month number.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def month_name(month_num: Column, names=None) -> Column:
    """Name of a month number 1-12 from ``names`` (English by default)."""
    names = list(names or ENGLISH_MONTH_NAMES)
    if len(names) != 12:
        raise ValueError("month names must list twelve months")
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), month_num)


def season(month_num: Column) -> Column:
    """winter, spring, summer or autumn for a month number."""
    return (
        F.when(month_num.isin(*WINTER_MONTHS), "winter")
        .when(month_num.isin(*SPRING_MONTHS), "spring")
        .when(month_num.isin(*SUMMER_MONTHS), "summer")
        .otherwise("autumn")
    )


def temp_bucket(temp: Column, null_label: str = "20_plus") -> Column:
    """Temperature bucket of a daily or monthly mean.

    Below 0 is ``below_0``, below 10 ``0_10``, below 20 ``10_20`` and anything
    else ``20_plus``.  A NULL temperature falls into ``null_label``, which
    defaults to ``20_plus`` as in the cleaned weather table.
    """
    bucket = (
        F.when(temp < 0, "below_0")
        .when(temp < 10, "0_10")
        .when(temp < 20, "10_20")
        .when(temp.isNotNull(), "20_plus")
    )
    return F.coalesce(bucket, F.lit(null_label))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")
