"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (for example ``loaded_at`` descending).

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most one row per key;
    a key with many versions does not pile up in one reducer.  NULL key
    values form one group, as in ``GROUP BY``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition that treats NULL key values as equal."""
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else (cond & part)
    return cond
