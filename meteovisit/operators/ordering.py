"""Ranking rows in a global order without funnelling them through one task."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_IN_GROUP = 100_000
MOST_GROUPS = 10_000
SAMPLES_IN_GROUP = 20


def count_below(cuts: list, value: Column, kind: str = "bigint") -> Column:
    """How many of the sorted ``cuts`` are smaller than ``value``, by binary search; 0 for NULL."""
    steps = [1 << power for power in reversed(range(len(cuts).bit_length()))]
    known = F.from_json(F.lit(json.dumps(cuts)), f"array<{kind}>")
    return F.aggregate(F.from_json(F.lit(json.dumps(steps)), "array<int>"), F.lit(0),
                       lambda at, step: F.when(F.get(known, at + step - 1) < value, at + step).otherwise(at))


def _sampled_cuts(df: DataFrame, column: str) -> list[str]:
    """Texts that cut the rows into groups of about ``ROWS_IN_GROUP``, from a sample chosen by hash.

    The sample follows from the texts alone and holds at most about
    ``MOST_GROUPS * SAMPLES_IN_GROUP`` of them, however large the table is.
    """
    rows = df.count()
    groups = min(rows // ROWS_IN_GROUP + 1, MOST_GROUPS)
    if groups == 1:
        return []
    one_in = max(1, rows // (groups * SAMPLES_IN_GROUP))
    sample = df.select(column).where(F.pmod(F.xxhash64(column), F.lit(one_in)) == 0).orderBy(column)
    return sorted({row[0] for row in sample.collect()[SAMPLES_IN_GROUP - 1::SAMPLES_IN_GROUP] if row[0] is not None})


def _starts(grouped: DataFrame, groups: int) -> list[int]:
    """How many rows lie in front of each group; one number for each of at most ``MOST_GROUPS`` groups."""
    if groups == 1:
        return [0]
    sizes = dict(grouped.groupBy("__group").count().collect())
    return list(accumulate((sizes.get(group, 0) for group in range(groups - 1)), initial=0))


def global_row_number(df: DataFrame, column: str, name: str = "row_number") -> DataFrame:
    """Add a 1-based position by the text in ``column`` (NULL first) across the whole DataFrame.

    Rows are numbered inside ranges of texts that hold about equally many
    rows, and each range starts where those before it end.  Both follow from
    the texts alone, so it does not matter how often, or over which
    partitions, Spark computes them.  Rows with equal texts are numbered in
    any order.  The few starts are constants of the plan, so the rows are
    read once and joined with nothing.
    """
    cuts = _sampled_cuts(df, column)
    grouped = df.withColumn("__group", count_below(cuts, F.col(column), "string") if cuts else F.lit(0))
    starts = F.from_json(F.lit(json.dumps(_starts(grouped, len(cuts) + 1))), "array<bigint>")
    within = F.row_number().over(Window.partitionBy("__group").orderBy(column))
    return grouped.withColumn(name, F.get(starts, F.col("__group")) + within).drop("__group")
