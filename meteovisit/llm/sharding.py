"""Spreading documents over shards in a reproducible random order.

Rows get global numbers, a Feistel network permutes the numbers, and the
permuted number alone says in which shard, and where in it, a row belongs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteovisit.llm.common import text_or_empty

BUCKETS = 4096
HALF_ROUNDS = 6
WALK = 128


def _permute(number: Column, left_size: Column, right_size: Column, seed: int) -> Column:
    """One pass of an unbalanced Feistel network over ``left_size * right_size`` numbers."""
    left, right = F.floor(number / right_size), F.pmod(number, right_size)
    for i in range(HALF_ROUNDS):
        if i % 2:
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed + i)), right_size), right_size)
        else:
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed + i)), left_size), left_size)
    return left * right_size + right


def shuffle_numbers(number: Column, total: Column, seed: int = 0) -> Column:
    """A permutation of 0 .. total - 1, computed from a number and the total alone.

    The network works on the smallest rectangle of numbers that holds the
    total; results outside the total walk on until they fall inside.  A walk
    leaves it for fewer steps than the rectangle is wide, so below
    ``WALK ** 2`` rows it always ends; above, each step ends it with a chance
    of over 99 %, and a row still outside fails the job instead of being lost.
    """
    left_size = F.ceil(F.sqrt(total.cast("double"))).cast("long")
    right_size = F.ceil(total / left_size).cast("long")
    step = lambda n: _permute(n, left_size, right_size, seed)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), step(number),
                         lambda at, _: F.when(at < total, at).otherwise(step(at)))
    first = step(number)
    return F.when(first < total, first).when(walked < total, walked).otherwise(
        F.raise_error(F.lit("cycle walk did not return")).cast("long"))


def assign_shards(documents: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Each document's ``shard`` and ``slot``; shard sizes differ by one row at most.

    Row numbers follow from ``doc_id`` and text, not from files or tasks, so
    any run over the same rows gives the same result.  Rows equal in both are
    counted together first and numbered in turn.  A null text has size 1 and
    the checksum of an empty one.
    """
    text = text_or_empty()
    rows = (
        documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
        .groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(BUCKETS)))
    )
    # One row for each bucket: its first row number and the total.
    in_order = Window.orderBy("bucket")
    starts = rows.groupBy("bucket").agg(F.sum("copies").alias("rows")).select(
        "bucket", (F.sum("rows").over(in_order) - F.col("rows")).alias("start"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    in_bucket = Window.partitionBy("bucket").orderBy("doc_id", "size", "text_crc32")
    numbered = rows.join(starts, "bucket").withColumn("end", F.col("start") + F.sum("copies").over(in_bucket)).select(
        "doc_id", "size", "text_crc32", "total",
        F.explode(F.sequence(F.col("end") - F.col("copies"), F.col("end") - 1)).alias("number"))
    place = shuffle_numbers(F.col("number"), F.col("total"), seed)
    return numbered.withColumn("place", place).select(
        "doc_id", "size", "text_crc32",
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"))
